SELECT invoice_id, sale_date, branch, cogs, tax, total,
    CASE WHEN isfinite(cogs) AND isfinite(unit_price)
        THEN round(abs(cogs - unit_price * quantity), 4) > 0.01 END AS bad_cogs,
    CASE WHEN isfinite(cogs) AND isfinite(tax)
        THEN round(abs(tax - 0.05 * cogs), 4) > 0.01 END AS bad_tax,
    CASE WHEN isfinite(cogs) AND isfinite(tax) AND isfinite(total)
        THEN round(abs(total - (cogs + tax)), 4) > 0.01 END AS bad_total
FROM stored_products
WHERE bad_cogs OR bad_tax OR bad_total
