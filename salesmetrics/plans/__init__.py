"""Whole runs: the twelve-table report, per-file reports and workbook exports."""
