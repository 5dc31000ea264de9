WITH checked AS (
    SELECT *, list_sort(list(cs_amount) OVER recent)[14] AS baseline
    FROM tab_day_totals
    WINDOW recent AS (PARTITION BY tab ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 28
)
SELECT *, cs_amount::DOUBLE / baseline AS ratio FROM checked WHERE baseline > 0 AND cs_amount > 5 * baseline
