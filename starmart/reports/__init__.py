"""Reports over the star schema.

The `sales` argument is the sales fact table, from `Warehouse.sales()` or `SourceViews.sales`. Every row
counts as an order line, including duplicates and revisions. Reports by period exclude lines with a null date.
"""
