"""Common table expressions shared by the `*_SQL` statements, in DuckDB's dialect."""

from starcast.functions.attributes import MEALS, SERVICE_KEYS
from starcast.settings import MODEL_FEATURES

IS_VALID_RATING = "user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)"

CELLS = f"cells AS (SELECT user_id, business_id, max(stars) AS stars FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL)"


def correlations(source: str = "cells", cte_name: str = "correlations") -> str:
    """Build a CTE with the Pearson correlation of every co-rated business pair.

    Includes both orderings of each pair, and self-pairs. `correlation` is null if undefined or zero.
    """
    return f"""{cte_name} AS (
        SELECT *, CASE WHEN NOT is_constant AND n_coraters * sum_ab <> sum_a * sum_b THEN
                   (n_coraters * sum_ab - sum_a * sum_b)
                   / sqrt((n_coraters * sum_aa - sum_a * sum_a) * (n_coraters * sum_bb - sum_b * sum_b))
               END AS correlation
        FROM (
            SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_coraters,
                   sum(a.stars) AS sum_a, sum(b.stars) AS sum_b, sum(a.stars * b.stars) AS sum_ab,
                   sum(a.stars * a.stars) AS sum_aa, sum(b.stars * b.stars) AS sum_bb,
                   min(a.stars) = max(a.stars) OR min(b.stars) = max(b.stars) AS is_constant
            FROM {source} a JOIN {source} b USING (user_id) GROUP BY 1, 2
        )
    )"""


CORRELATIONS = f"{CELLS}, {correlations()}"

RANKED_POSITIVE_LINKS = f"""{CORRELATIONS}, positive_lists AS (
    SELECT *, row_number() OVER (PARTITION BY business_a ORDER BY round(correlation, 9) DESC, business_b) AS rank_no
    FROM correlations WHERE business_a <> business_b AND n_coraters >= 10 AND correlation > 0
)"""

LOOKUPS = f"""{CORRELATIONS}, lookups AS (
    SELECT r.user_id, r.business_id, c.business_id AS neighbour_id, c.stars, n_coraters, is_constant, correlation,
           coalesce(CASE WHEN n_coraters >= 10 THEN correlation END, 0.5) AS similarity
    FROM (SELECT DISTINCT user_id, business_id FROM requests) r
    JOIN cells c USING (user_id)
    LEFT JOIN correlations ON business_a = r.business_id AND business_b = c.business_id
)"""

NEIGHBOURS = f"""{LOOKUPS}, neighbours AS (
    SELECT user_id, business_id, neighbour_id,
           row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
               AS rank_no,
           stars, similarity * similarity * similarity AS weight
    FROM lookups QUALIFY rank_no <= 100
), cf_scores AS (
    SELECT user_id, business_id, count(*)::INT AS n_neighbours, sum(weight * stars) / sum(abs(weight)) AS cf_score
    FROM neighbours GROUP BY ALL
)"""

# Joins requests `r` to per-pair results `s`. Null-safe on business_id, because a null business also has a result.
REQUEST_JOIN_CONDITION = (
    "r.user_id = s.user_id AND r.business_id IS NOT DISTINCT FROM s.business_id"
)

LATEST_SCORES = """latest_scores AS (
    SELECT scorer, user_id, business_id, arg_max(prediction, score_no) AS score
    FROM prior_scores WHERE isfinite(prediction) GROUP BY ALL
)"""

SCORED = f"""{LATEST_SCORES}, scored AS (
    SELECT *, score - stars AS miss FROM requests JOIN latest_scores USING (user_id, business_id) WHERE isfinite(stars)
)"""

ALIGNED = f"""{LATEST_SCORES}, aligned AS (
    SELECT r.*, c.score AS cf_score, m.score AS model_score
    FROM requests r
    LEFT JOIN (FROM latest_scores WHERE scorer = 'item_cf') c USING (user_id, business_id)
    LEFT JOIN (FROM latest_scores WHERE scorer = 'model') m USING (user_id, business_id)
)"""

EVENTS = f"""feed_events AS (
    SELECT DISTINCT *, DATE '1970-01-01' + floor(epoch_us(rated_at) / 86400e6)::INT AS rated_on
    FROM rating_feed WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL
), latest_events AS (
    SELECT user_id, business_id, stars, event_id, count(*) OVER (PARTITION BY user_id, business_id) AS n_events
    FROM feed_events
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""


def business_feature_query(
    source: str = "business_profiles", flag: str = "lower(attributes['{key}']) = 'true'"
) -> str:
    """Build the business feature query over `source`. `flag` is the predicate template for service attributes."""
    predicates = {name: flag.format(key=key) for name, key in SERVICE_KEYS.items()}
    predicates |= {
        meal: f"contains(attributes['GoodForMeal'], '''{meal}'': True')"
        for meal in MEALS
    }
    price = "try_cast(attributes['RestaurantsPriceRange2'] AS DOUBLE)"
    return f"""
        SELECT business_id, stars AS business_stars, review_count AS business_review_count, is_open,
               CASE WHEN isfinite({price}) THEN {price} ELSE 2 END AS price_range,
               {", ".join(f"coalesce({predicate}, false)::DOUBLE AS {name}" for name, predicate in predicates.items())}
        FROM {source}"""


FEATURE_ROWS = f"""business_rows AS ({business_feature_query()}),
user_rows AS (SELECT * RENAME (review_count AS user_review_count) FROM user_profiles),
training AS (FROM ratings JOIN user_rows USING (user_id) JOIN business_rows USING (business_id) WHERE isfinite(stars)),
enriched AS (FROM requests LEFT JOIN user_rows USING (user_id) LEFT JOIN business_rows USING (business_id))"""


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template for each model feature. `{name}` is its name and `{known}` its value, null unless finite."""
    return separator.join(
        template.format(
            name=name,
            known=f"(CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END)",
        )
        for name in MODEL_FEATURES
    )


def csv_fields(lines_table: str) -> str:
    return rf"""csv_fields AS (
        SELECT line_id, file_name, is_header, len(parts) AS n_fields, parts[1] AS user_id, parts[2] AS business_id,
               CASE WHEN regexp_full_match(parts[3], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN parts[3]::DOUBLE END AS stars
        FROM (
            SELECT *, string_split(line_text, ',') AS parts,
                   line_text = arg_min(line_text, line_id) OVER (PARTITION BY file_name) AS is_header
            FROM {lines_table}
        )
    )"""


def _parse_json_objects(lines_table: str, id_field: str) -> str:
    return f"""
        SELECT line_id, status, CASE WHEN status = 'ok' THEN doc END AS doc
        FROM (
            SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc,
                   CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                        WHEN json_type(doc, '{id_field}') = 'VARCHAR' AND (doc ->> '{id_field}') <> '' THEN 'ok'
                        ELSE 'no_id' END AS status
            FROM {lines_table}
        )"""


def _extract_json_number(name: str, sql_type: str) -> str:
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    value = f"try_cast(doc ->> '{name}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{name}') IN ({json_types}) THEN {value} END AS {name}"


USER_COUNT_COLUMNS = (
    "review_count",
    "useful",
    "fans",
    "compliment_note",
    "compliment_hot",
)

PARSED_USERS = f"""parsed_users AS (
    SELECT line_id, status, doc ->> 'user_id' AS user_id, {_extract_json_number("average_stars", "DOUBLE")},
           {", ".join(_extract_json_number(name, "BIGINT") for name in USER_COUNT_COLUMNS)}
    FROM ({_parse_json_objects("user_lines", "user_id")})
)"""

PARSED_BUSINESSES = f"""parsed_businesses AS (
    SELECT line_id, status, doc ->> 'business_id' AS business_id, {_extract_json_number("stars", "DOUBLE")},
           {_extract_json_number("review_count", "BIGINT")}, {_extract_json_number("is_open", "INT")},
           CASE WHEN json_type(doc, 'attributes') = 'OBJECT' THEN (doc -> 'attributes')::MAP(VARCHAR, VARCHAR) END
               AS attributes
    FROM ({_parse_json_objects("business_lines", "business_id")})
)"""
