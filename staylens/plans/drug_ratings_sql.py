"""DuckDB reference SQL for :mod:`staylens.plans.drug_ratings`."""

from functools import reduce

from staylens.plans.preparation_sql import TYPED_RATINGS

_STRIPPED_NAME = reduce(
    lambda expr, suffix: f"replace({expr}, ' {suffix}', '')",
    ("xr", "er", "sr", "cr", "ir", "dr", "xl", "hct"),
    "lower(drug_name)",
)
_NAMED_RATINGS = f"""(
    SELECT *,
           CASE WHEN regexp_matches(lower(condition_name), 'pain|arthritis|inflammation') THEN 'pain'
                WHEN regexp_matches(lower(condition_name), 'asthma|copd|respiratory|lung') THEN 'respiratory'
                WHEN regexp_matches(lower(condition_name), 'heart|cardiac|cardiovascular') THEN 'heart'
                WHEN regexp_matches(lower(condition_name), 'diabetes|type 2|type 1|blood sugar') THEN 'diabetes'
                ELSE split_part(condition_name, ',', 1) END AS condition_category,
           if(lower(drug_type) = 'generic', lower(drug_name), {_STRIPPED_NAME}) AS generic_name
    FROM (
        SELECT * REPLACE (coalesce(drug_name, 'Unknown') AS drug_name,
                          coalesce(condition_name, 'Unknown') AS condition_name,
                          coalesce(drug_type, 'Unknown') AS drug_type)
        FROM {TYPED_RATINGS}
    )
)"""
_RESCALED_SCORES = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) * if(max({name}) OVER () <= 10, 10, 1) AS {name}"
    for name in ("effective", "ease_of_use", "satisfaction")
)

SCORED_RATINGS = f"""
SELECT drug_id, drug_name, condition_name, drug_type, reviews, effective, ease_of_use, satisfaction,
       effective * 0.5 + ease_of_use * 0.2 + satisfaction * 0.3 AS composite_score, condition_category, generic_name,
       avg(effective) OVER (PARTITION BY generic_name) AS avg_drug_effectiveness
FROM (SELECT * REPLACE (coalesce(reviews, median(reviews) OVER ()) AS reviews, {_RESCALED_SCORES}) FROM {_NAMED_RATINGS})
"""

MOST_RATED_DRUGS = f"""
SELECT drug_name,
       row_number() OVER (ORDER BY round(mean_effectiveness, 9) DESC NULLS LAST, drug_name)::INT AS sort_order,
       row_count, mean_effectiveness
FROM (
    SELECT drug_name, count(*) AS row_count, avg(effective) AS mean_effectiveness FROM {TYPED_RATINGS}
    WHERE drug_name IS NOT NULL GROUP BY drug_name ORDER BY row_count DESC, drug_name LIMIT 10
)
"""

TOP_CATEGORIES = f"""
SELECT condition_category, row_number() OVER (ORDER BY count(*) DESC, condition_category)::INT AS sort_order,
       count(*) AS row_count, count(DISTINCT drug_name) AS drug_count
FROM {_NAMED_RATINGS} GROUP BY condition_category QUALIFY sort_order <= 5
"""
