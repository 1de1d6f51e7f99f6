"""Transformations that build the summary and reports from order tables.

Unless documented otherwise, rows are not deduplicated, all order statuses are included, strings are
compared exactly, null amounts are summed as 0, and weeks are identified by their Monday start date.
"""
