SELECT target, invoice_id, sale_date, quantity,
    if(target <> 'inventory', total, NULL) AS total,
    if(target <> 'inventory', branch, NULL) AS branch,
    if(target <> 'sales', product_line, NULL) AS product_line
FROM {{added_rows}}
