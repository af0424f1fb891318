"""Writing results: Parquet tables and single named CSV files, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from tillsight.session import checkpoint_dir

_FILE_THREADS = 8  # files moved at a time
_FILES_PER_TASK = 100


def written_table(df: DataFrame, name: str, path: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it as read back.

    Without ``path`` the table is a new folder, starting with ``name``, under the session's shared checkpoint folder. An
    existing table is never touched: the write fails if ``path`` exists. Filters on ``partition_by`` read only what they need.
    """
    spark = df.sparkSession
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def hadoop_path(spark, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one UTF-8 CSV file with a header, in row order, and return its path.

    Spark writes a folder of part files; the rows go through one writer task
    into a staging folder made for this call, whose single part file is then
    renamed to ``folder/file_name`` and the staging folder removed. Fails if the file exists.
    """
    spark = df.sparkSession
    fs, target = hadoop_path(spark, f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(target.toString())
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (df.coalesce(1).write.option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .mode("errorifexists").csv(staging))
    _, staging_path = hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    fs.rename(parts[0], target)
    fs.delete(staging_path, True)
    return target.toString()


def write_csv_files(rows: DataFrame, folder: str, files: list[str], order: list[Column],
                    without: tuple[str, ...] = ()) -> None:
    """Write many named UTF-8 CSV files with a header in one job.

    ``rows`` has a column ``file`` with each row's path under ``folder``, which is left out, like the columns
    ``without``; the others make the header. The rows of a file follow ``order`` and go through one task, which sorts on disk where needed. Each of ``files`` without
    rows has a header only. Fails if any of them exists.
    """
    spark = rows.sparkSession
    folder = folder.rstrip("/")
    fs, root = hadoop_path(spark, folder)
    jvm = spark.sparkContext._jvm
    # Looked up once: every step of such a name is a call to the JVM, and there can be very many files.
    new_path = jvm.org.apache.hadoop.fs.Path
    targets = {file: f"{folder}/{file}" for file in files}
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        if fs.exists(root):
            for target, found in zip(targets.values(), pool.map(lambda t: fs.exists(new_path(t)), targets.values()), strict=True):
                if found:
                    raise FileExistsError(target)
        for _ in pool.map(lambda parent: fs.mkdirs(new_path(parent)), {t.rpartition("/")[0] for t in targets.values()}):
            pass
        staging = f"{folder}/_staging-{uuid.uuid4().hex}"
        # Files cost more than their rows, so adaptive execution, which goes by bytes, must not bring them together in one task.
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(files) // _FILES_PER_TASK)
        (rows.repartition(tasks, "file").sortWithinPartitions("file", *order).drop(*without).write.partitionBy("file")
         .option("header", True).option("escape", '"').option("encoding", "UTF-8")
         # Tasks publish their own files. A failed job leaves them in the staging folder only.
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").csv(staging))
        file_util = jvm.org.apache.hadoop.fs.FileUtil
        written = file_util.stat2Paths(fs.listStatus(file_util.stat2Paths(fs.listStatus(new_path(staging)))))
        moves = []
        for part in written:
            *_, value, name = part.toString().split("/")
            if name.startswith("part-"):
                moves.append((part, targets.pop(unquote(value.partition("=")[2]))))
        for (part, target), moved in zip(moves, pool.map(lambda m: fs.rename(m[0], new_path(m[1])), moves), strict=True):
            if not moved:
                raise OSError(f"cannot move {part} to {target}")
        header = (",".join(c for c in rows.columns if c not in ("file", *without)) + "\n").encode()

        def write_header(target: str) -> None:
            out = fs.create(new_path(target), False)
            out.write(bytearray(header))
            out.close()

        for _ in pool.map(write_header, targets.values()):
            pass
    fs.delete(new_path(staging), True)
