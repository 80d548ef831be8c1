WITH policies AS (
    FROM $life_lapse_extract
), cells AS (
    SELECT lapsed, name || '=' || level AS feature, 1::DOUBLE AS x
    FROM policies UNPIVOT (level FOR name IN (sex, marital, profession, age_band, bmi_band))
    UNION ALL
    SELECT lapsed, name,
        coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0)
    FROM policies UNPIVOT (x FOR name IN (smoker, q1_buy, q2_buy, q3_buy, q4_buy))
    WINDOW w AS (PARTITION BY name)
), classes AS (
    SELECT lapsed AS class, count(*) / sum(count(*)) OVER () AS share FROM policies GROUP BY lapsed
), sums AS (
    SELECT feature, sum(if(lapsed = class, x, 0)) AS observed, sum(x) * share AS expected
    FROM cells, classes GROUP BY feature, class, share
), scores AS (
    SELECT feature, sum((observed - expected) ^ 2 / nullif(expected, 0)) AS score
    FROM sums GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, feature)::INT AS position,
    position <= 10 AS selected
FROM scores
