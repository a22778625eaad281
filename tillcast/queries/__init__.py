"""Every job and report as a function of a session and a data folder.

A data folder holds `invoice_feed`, `invoice_uploads`, `stock_on_hand`, `supplier_lead_times`,
`stored_products`, `stored_sales` and `stored_inventory`, each as `<name>.parquet`; the folder of a
store serves for the last three. It is only read: a query that writes does so to a trial store in
scratch space, which starts from the folder's tables without copying them.
"""
