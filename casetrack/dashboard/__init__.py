"""Dashboard datasets: KPI cards, filters, rankings, maps and the public export."""
