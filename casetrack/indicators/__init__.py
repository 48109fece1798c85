"""Epidemiological indicators computed from annual case counts.

In this package, `cases` is a DataFrame of valid annual rows, as returned by
`operators.cases.select_case_rows`.
"""
