"""Continuous and incremental jobs: streaming retail lines and daily metric refreshes."""
