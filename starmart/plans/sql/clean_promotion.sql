SELECT PromotionKey, PromotionAlternateKey, EnglishPromotionName AS PromotionName,
    EnglishPromotionType AS PromotionType, EnglishPromotionCategory AS PromotionCategory,
    CASE WHEN NOT isnan(DiscountPct) THEN DiscountPct END AS DiscountPct, StartDate, EndDate,
    coalesce(MinQty, 0) AS MinQty, coalesce(MaxQty, 0) AS MaxQty
FROM src_promotion
