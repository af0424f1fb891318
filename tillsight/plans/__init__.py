"""Jobs: the operators composed over the input tables, one function per report."""
