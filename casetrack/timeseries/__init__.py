"""Monthly time series surveillance: seasonality, thresholds, outbreaks and approximate summaries.

Functions in this package take `cases`: monthly rows validated by
`operators.cases.select_case_rows`. A series is one disease in one municipality, and missing months
count as 0.
"""
