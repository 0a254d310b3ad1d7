"""Inputs and outputs: Parquet tables, uploaded workbooks, report folders."""
