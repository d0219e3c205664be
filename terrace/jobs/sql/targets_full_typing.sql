-- Uses: raw_targets AS raw, documents, day_texts
SELECT raw_id, element_index, store_id, day AS target_date, measures[1] AS gross_revenue,
    round(measures[2])::BIGINT AS shipped_orders, measures[3] AS markup,
    round(measures[4])::BIGINT AS first_time_buyers, round(measures[5])::BIGINT AS returning_buyers,
    measures[6] AS dr_media_budget, measures[7] AS aov, measures[8] AS omnicos,
    measures[9] AS online_cac
FROM (
    SELECT raw_id, element_index, store_id,
        if(length(target_date) = 10, try_strptime(target_date, ['%Y-%m-%d', '%d/%m/%Y']), NULL)::DATE
            AS day,
        [
            try_cast(regexp_extract(translate(cell, ' $,', ''), '^(-?\d+(\.\d+)?)%?$', 1) AS DOUBLE)
                / if(contains(cell, '%'), 100, 1)
            FOR cell IN [gross_revenue, shipped_orders, markup, first_time_buyers, returning_buyers,
                dr_media_budget, aov, omnicos, online_cac]
        ] AS measures
    FROM day_texts)
WHERE day IS NOT NULL
