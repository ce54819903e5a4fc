"""Pieces of DuckDB SQL that the statements beside the queries share."""


def parse_date_sql(column: str) -> str:
    """The date in a text column, or null."""
    form = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return (
        f"CASE WHEN {form} AND {column} >= '0001' THEN TRY_CAST({column} AS DATE) END"
    )


def parse_timestamp_sql(column: str) -> str:
    """The time in a text column, or null."""
    form = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')"
    return f"CASE WHEN {form} AND {column} >= '0001' THEN TRY_CAST({column} AS TIMESTAMP) END"


def split_list_sql(column: str) -> str:
    """The trimmed, non-empty entries of a comma-separated list."""
    space = r"[\t-\r\x{85}\p{Z}]+"
    trimmed = f"regexp_replace(piece, '^{space}|{space}$', '', 'g')"
    pieces = f"list_transform(string_split(coalesce({column}, ''), ','), lambda piece: {trimmed})"
    return f"list_filter({pieces}, lambda entry: entry <> '')"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """A ratio rounded half away from zero to two places, in integers because DuckDB divides in floats."""
    top, bottom = (
        f"CAST(({term})::DECIMAL(30,2) * 100 AS HUGEINT)"
        for term in (numerator, denominator)
    )
    cents = f"sign({top}) * sign({bottom}) * ((200 * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0))"
    return f"CAST(CAST({cents} AS DECIMAL(22,0)) * 0.01 AS DECIMAL(20,2))"


CLICK_COUNT_EXPR = "count(*) FILTER (WHERE was_clicked)"

# The three exports, typed, with a flag "sound" for the rows that keep their table's own limits.
EXPORTED_EVENTS_CTE = f"""exported_events AS (
    SELECT *, event_id IS NOT NULL AND length(event_id) <= 36 AND coalesce(length(device), 0) <= 50
              AND NOT bad_time AND NOT negative AS sound
    FROM (
        SELECT src_order, nullif(event_id, '') AS event_id, nullif(advertiser_name, '') AS advertiser_name,
               nullif(campaign_name, '') AS campaign_name, user_id, nullif(device, '') AS device,
               nullif(location_name, '') AS location_name, {parse_timestamp_sql("event_time")} AS ts,
               bid_amount, ad_cost, ad_revenue, coalesce(lower(was_clicked) = 'true', false) AS was_clicked,
               {parse_timestamp_sql("click_time")} AS click_ts,
               coalesce(event_time, '') <> '' AND ts IS NULL AS bad_time,
               coalesce(bid_amount < 0 OR ad_cost < 0 OR ad_revenue < 0, false) AS negative
        FROM raw_events))"""

EXPORTED_USERS_CTE = f"""exported_users AS (
    SELECT *, user_id IS NOT NULL AND NOT (bad_age OR bad_gender OR bad_date) AS sound
    FROM (
        SELECT src_order, user_id, age, nullif(gender, '') AS gender, nullif(location_name, '') AS location_name,
               {split_list_sql("interest_list")} AS interest_names, {parse_date_sql("signup_date")} AS signup_day,
               coalesce(age < 1 OR age > 119, false) AS bad_age,
               coalesce(gender, '') NOT IN ('Male', 'Female', 'Non-Binary') AS bad_gender,
               coalesce(signup_date, '') <> '' AND signup_day IS NULL AS bad_date
        FROM raw_users))"""

EXPORTED_CAMPAIGNS_CTE = f"""exported_campaigns AS (
    SELECT *, campaign_name IS NOT NULL
              AND NOT (long_name OR long_slot OR negative_budget OR bad_age OR bad_date) AS sound
    FROM (
        SELECT src_order, nullif(advertiser_name, '') AS advertiser_name, nullif(campaign_name, '') AS campaign_name,
               {parse_date_sql("campaign_start_date")} AS start_date, {parse_date_sql("campaign_end_date")} AS end_date,
               nullif(ad_slot_size, '') AS ad_slot_size, budget, remaining_budget,
               ['USA', 'UK', 'Germany', 'India', 'Australia'] AS countries,
               nullif(regexp_extract(targeting_criteria, 'Age ([0-9]+)-([0-9]+)', 1), '') AS low,
               nullif(regexp_extract(targeting_criteria, 'Age ([0-9]+)-([0-9]+)', 2), '') AS high,
               TRY_CAST(low AS INTEGER) AS age_min, TRY_CAST(high AS INTEGER) AS age_max,
               list_filter(countries, lambda place: contains(targeting_criteria, place))[1] AS country,
               list_filter({split_list_sql("targeting_criteria")},
                           lambda item: item NOT LIKE 'Age%' AND NOT list_contains(countries, item)) AS interest_names,
               coalesce(length(campaign_name) > 100, false) AS long_name,
               coalesce(length(ad_slot_size) > 50, false) AS long_slot,
               coalesce(budget < 0 OR remaining_budget < 0, false) AS negative_budget,
               high IS NOT NULL AND coalesce(age_max > 120, true) AS bad_age,
               (coalesce(campaign_start_date, '') <> '' AND start_date IS NULL)
                   OR (coalesce(campaign_end_date, '') <> '' AND end_date IS NULL) AS bad_date
        FROM raw_campaigns))"""

# The impressions that user documents hold.
DOCUMENT_EVENTS_CTE = f"""{EXPORTED_EVENTS_CTE},
documented AS (
    SELECT *, device || '_' || strftime(ts, '%Y-%m-%d') AS session_id
    FROM exported_events
    WHERE device IS NOT NULL AND ts IS NOT NULL AND user_id IN (SELECT user_id FROM raw_users))"""

CAMPAIGN_IDS_CTE = "campaign_ids AS (SELECT campaign_name, max(campaign_id) AS campaign_id FROM campaigns GROUP BY 1)"
