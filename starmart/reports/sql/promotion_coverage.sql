SELECT PromotionKey, count(Canal) AS line_count, count(*) FILTER (DiscountAmount > 0) AS discounted_lines,
    coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue,
    coalesce(sum(DiscountAmount), 0)::DECIMAL(29, 4) AS discount,
    coalesce(sum(Lucro), 0)::DECIMAL(29, 4) AS profit
FROM src_promotion
LEFT JOIN lines ON order_day >= StartDate::DATE AND (EndDate IS NULL OR order_day <= EndDate::DATE)
    AND OrderQuantity >= coalesce(MinQty, 0) AND (coalesce(MaxQty, 0) = 0 OR OrderQuantity <= MaxQty)
GROUP BY PromotionKey
