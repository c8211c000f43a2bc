-- Price list with the half-up rounded gold saving and the gold price.
SELECT activity_id, activity_name, extra_fee,
       CAST(round(extra_fee * coalesce(gold_discount, 0), 2) AS DECIMAL(12,2)) AS gold_saving,
       CAST(extra_fee - round(extra_fee * coalesce(gold_discount, 0), 2) AS DECIMAL(12,2))
           AS gold_fee
FROM activities
