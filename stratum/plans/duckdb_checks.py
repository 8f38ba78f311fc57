"""Independent DuckDB SQL for the warehouse, used to check the Spark jobs.

Each constant is one SELECT over the raw feed tables registered as views
(``company_lines``, ``review_feed``, ``policy_feed``) that states what the
matching job returns, written directly from the cleaning and modelling rules
rather than from the Spark code.  ``WAREHOUSE_CTES`` builds Silver and Gold as
common table expressions; the query constants select from them.
"""

from __future__ import annotations

# Whitespace that Python's str.strip() removes: RE2 \pZ (Unicode separators)
# plus the ASCII controls \t \n \v \f \r, U+001C..U+001F and U+0085.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]"
_TS = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN try_cast({s} AS DOUBLE) END)"


def _ts(x: str) -> str:
    z = f"regexp_extract({x}, '^{_TS}$', 3)"
    local = (
        f"try_cast(regexp_extract({x}, '^{_TS}$', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({x}, '^{_TS}$', 2), ''), '00:00:00') AS TIMESTAMP)"
    )
    minutes = (
        f"(CASE WHEN {z} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({z}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({z}, 2, 2) AS INTEGER) * 60 + CAST(substr({z}, 5, 2) AS INTEGER)) END)"
    )
    return f"(CASE WHEN regexp_full_match({x}, '{_TS}') THEN {local} - to_minutes({minutes}) END)"


def _token(x: str) -> str:
    return f"regexp_replace(lower({_strip(x)}), '{_WS}+', '_', 'g')"


def _half_up(total: str, count: str) -> str:
    return f"(CAST(((200 * ({total}) + ({count})) // (2 * ({count}))) AS DOUBLE) / 100.0)"


def _datekey(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))"


WAREHOUSE_CTES = f"""
bronze_companies AS (
    SELECT line_no, landed_at,
           json_extract_string(line, '$.company_id') AS company_id,
           json_extract_string(line, '$.name') AS name,
           json_extract_string(line, '$.industry') AS industry,
           json_extract_string(line, '$.city') AS city,
           json_extract_string(line, '$.created_at') AS created_at
    FROM company_lines
),
company_rows AS (
    SELECT line_no,
           upper({_strip('company_id')}) AS company_id,
           {_strip("coalesce(name, 'Unknown Company')")} AS name,
           {_strip("coalesce(industry, 'Unknown')")} AS industry,
           {_strip("coalesce(city, 'Unknown')")} AS city,
           {_ts('created_at')} AS created_at
    FROM bronze_companies
),
silver_companies AS (
    SELECT company_id, name, industry, city, created_at, max(line_no) AS line_no
    FROM company_rows
    WHERE regexp_full_match(company_id, 'C[0-9]{{6}}') AND created_at IS NOT NULL
    GROUP BY company_id, name, industry, city, created_at
),
review_rows AS (
    SELECT line_no,
           {_strip('event_id')} AS event_id,
           upper({_strip('company_id')}) AS company_id,
           {_num('rating')} AS rating,
           {_ts('review_date')} AS review_date,
           {_token('channel')} AS channel
    FROM review_feed
),
review_last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY line_no DESC) AS rn
        FROM review_rows WHERE event_id IS NOT NULL
    ) WHERE rn = 1
),
silver_reviews AS (
    SELECT event_id, company_id, CAST(trunc(rating) AS TINYINT) AS rating, review_date, channel
    FROM review_last
    WHERE company_id IS NOT NULL AND rating IS NOT NULL AND review_date IS NOT NULL AND channel IS NOT NULL
      AND rating >= 1 AND rating <= 5
      AND company_id IN (SELECT company_id FROM silver_companies)
),
policy_rows AS (
    SELECT line_no,
           {_strip('policy_id')} AS policy_id,
           upper({_strip('company_id')}) AS company_id,
           {_num('premium_amount')} AS premium_amount,
           {_ts('start_date')} AS start_date,
           lower({_strip('status')}) AS status
    FROM policy_feed
),
policy_last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY line_no DESC) AS rn
        FROM policy_rows WHERE policy_id IS NOT NULL
    ) WHERE rn = 1
),
silver_policies AS (
    SELECT policy_id, company_id, premium_amount, start_date,
           CASE WHEN status IN ('active', 'lapsed', 'cancelled', 'pending') THEN status ELSE 'unknown' END AS status
    FROM policy_last
    WHERE company_id IS NOT NULL AND premium_amount IS NOT NULL AND start_date IS NOT NULL
      AND premium_amount > 0
      AND company_id IN (SELECT company_id FROM silver_companies)
),
fact_days AS (
    SELECT CAST(review_date AS DATE) AS d FROM silver_reviews
    UNION ALL
    SELECT CAST(start_date AS DATE) AS d FROM silver_policies
),
dim_date AS (
    SELECT CAST({_datekey('d')} AS INTEGER) AS date_key, d AS date,
           CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS TINYINT) AS month,
           CAST(day(d) AS TINYINT) AS day, CAST(weekofyear(d) AS SMALLINT) AS week,
           dayname(d) AS weekday_name
    FROM (
        SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
        FROM fact_days HAVING min(d) IS NOT NULL
    )
),
company_daily AS (
    SELECT company_id, day, name, city, industry, ts, seq FROM (
        SELECT company_id, CAST(created_at AS DATE) AS day, name, city, industry,
               created_at AS ts, line_no AS seq,
               row_number() OVER (PARTITION BY company_id, CAST(created_at AS DATE), name, city, industry
                                  ORDER BY created_at DESC, line_no DESC) AS rn
        FROM silver_companies
    ) WHERE rn = 1
),
company_opened AS (
    SELECT * FROM (
        SELECT *,
               lag(name) OVER w AS prev_name, lag(city) OVER w AS prev_city,
               lag(industry) OVER w AS prev_industry, row_number() OVER w AS pos
        FROM company_daily
        WINDOW w AS (PARTITION BY company_id ORDER BY ts, seq)
    )
    WHERE pos = 1 OR prev_name IS DISTINCT FROM name OR prev_city IS DISTINCT FROM city
       OR prev_industry IS DISTINCT FROM industry
),
company_versions AS (
    SELECT company_id, name, city, industry, ts, seq,
           CASE WHEN row_number() OVER w = 1 AND (SELECT min(d) FROM fact_days) < day
                THEN (SELECT min(d) FROM fact_days) ELSE day END AS valid_from,
           CAST(lead(day) OVER w - 1 AS DATE) AS valid_to,
           lead(day) OVER w IS NULL AS is_current
    FROM company_opened
    WINDOW w AS (PARTITION BY company_id ORDER BY ts, seq)
),
dim_company AS (
    SELECT CAST(row_number() OVER (ORDER BY company_id, valid_from, ts, seq) AS INTEGER) AS company_key,
           company_id, name, city, industry, valid_from, valid_to, is_current
    FROM company_versions
),
dim_channel AS (
    SELECT CAST(row_number() OVER (ORDER BY channel) AS SMALLINT) AS channel_key, channel AS channel_name
    FROM (SELECT DISTINCT channel FROM silver_reviews WHERE channel IS NOT NULL)
),
dim_policy_status AS (
    SELECT CAST(row_number() OVER (ORDER BY status) AS SMALLINT) AS status_key, status
    FROM (SELECT DISTINCT status FROM silver_policies WHERE status IS NOT NULL)
),
review_versions AS (
    SELECT * FROM (
        SELECT r.*, CAST(r.review_date AS DATE) AS rday, c.company_key,
               row_number() OVER (PARTITION BY r.event_id ORDER BY c.valid_from DESC, c.company_key DESC) AS pick
        FROM silver_reviews r
        JOIN dim_company c ON r.company_id = c.company_id
         AND CAST(r.review_date AS DATE) >= c.valid_from
         AND (c.valid_to IS NULL OR CAST(r.review_date AS DATE) <= c.valid_to)
    ) WHERE pick = 1
),
fact_review AS (
    SELECT CAST(row_number() OVER (ORDER BY v.event_id) AS BIGINT) AS review_key, v.event_id,
           CAST({_datekey('v.rday')} AS BIGINT) AS date_key,
           CAST(v.company_key AS BIGINT) AS company_key,
           CAST(ch.channel_key AS BIGINT) AS channel_key, v.rating
    FROM review_versions v LEFT JOIN dim_channel ch ON v.channel = ch.channel_name
),
policy_versions AS (
    SELECT * FROM (
        SELECT p.*, CAST(p.start_date AS DATE) AS pday, c.company_key,
               row_number() OVER (PARTITION BY p.policy_id ORDER BY c.valid_from DESC, c.company_key DESC) AS pick
        FROM silver_policies p
        JOIN dim_company c ON p.company_id = c.company_id
         AND CAST(p.start_date AS DATE) >= c.valid_from
         AND (c.valid_to IS NULL OR CAST(p.start_date AS DATE) <= c.valid_to)
    ) WHERE pick = 1
),
fact_policy_premium AS (
    SELECT v.policy_id, CAST({_datekey('v.pday')} AS BIGINT) AS date_key,
           CAST(v.company_key AS BIGINT) AS company_key, CAST(s.status_key AS BIGINT) AS status_key,
           v.premium_amount
    FROM policy_versions v LEFT JOIN dim_policy_status s ON v.status = s.status
)
"""


def with_warehouse(select: str) -> str:
    """A full DuckDB query: the warehouse CTEs followed by ``select``."""
    return f"WITH {WAREHOUSE_CTES.strip()}\n{select.strip()}\n"


SILVER_COMPANIES = with_warehouse("SELECT * FROM silver_companies")
SILVER_REVIEWS = with_warehouse("SELECT * FROM silver_reviews")
SILVER_POLICIES = with_warehouse("SELECT * FROM silver_policies")
DIM_DATE = with_warehouse("SELECT * FROM dim_date")
DIM_COMPANY_SCD2 = with_warehouse("SELECT * FROM dim_company")
DIM_CHANNEL = with_warehouse("SELECT * FROM dim_channel")
DIM_POLICY_STATUS = with_warehouse("SELECT * FROM dim_policy_status")
FACT_REVIEW = with_warehouse("SELECT * FROM fact_review")
FACT_POLICY_PREMIUM = with_warehouse("SELECT * FROM fact_policy_premium")
INGEST_COMPANY_FEED = with_warehouse("SELECT * FROM bronze_companies")

AVG_RATING_BY_INDUSTRY = with_warehouse(f"""
SELECT industry, {_half_up('s', 'n')} AS avg_rating, n AS review_count
FROM (SELECT c.industry, sum(f.rating) AS s, count(*) AS n
      FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key GROUP BY c.industry)
ORDER BY avg_rating DESC, review_count DESC, industry
""")

PREMIUM_SUM_BY_CITY_MONTH = with_warehouse("""
SELECT c.city, d.year, d.month,
       CAST(round(sum(CAST(f.premium_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS premium_sum,
       count(*) AS policy_count
FROM fact_policy_premium f
JOIN dim_company c ON f.company_key = c.company_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.city, d.year, d.month
ORDER BY d.year, d.month, premium_sum DESC, c.city
""")


def _top_companies(end_day: str) -> str:
    return f"""
SELECT company_id, company_name, {_half_up('s', 'n')} AS avg_rating_90d, n AS review_count_90d
FROM (SELECT c.company_id, c.name AS company_name, sum(f.rating) AS s, count(*) AS n
      FROM fact_review f
      JOIN dim_date d ON f.date_key = d.date_key
      JOIN dim_company c ON f.company_key = c.company_key
      WHERE d.date >= CAST({end_day} AS DATE) - 90 AND d.date <= CAST({end_day} AS DATE)
      GROUP BY c.company_id, c.name
      HAVING count(*) >= 5)
ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
LIMIT 20
"""


TOP_COMPANIES_BY_RATING_LAST_90_DAYS = with_warehouse(
    _top_companies("(SELECT max(d.date) FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key)")
)

TOP_COMPANIES_AS_OF = with_warehouse(_top_companies("DATE '2025-09-30'"))

REJECTED_COMPANIES = with_warehouse("""
SELECT r.line_no, r.company_id,
       CASE WHEN r.company_id IS NULL OR NOT regexp_full_match(r.company_id, 'C[0-9]{6}') THEN 'bad_id'
            WHEN r.created_at IS NULL THEN 'bad_created_at'
            ELSE 'duplicate' END AS reason
FROM company_rows r
WHERE r.line_no NOT IN (SELECT line_no FROM silver_companies)
""")

REJECTED_REVIEWS = with_warehouse("""
SELECT line_no, event_id, reason FROM (
    SELECT r.line_no, r.event_id,
           CASE WHEN r.event_id IS NULL THEN 'missing_id'
                WHEN r.line_no < max(r.line_no) OVER (PARTITION BY r.event_id) THEN 'superseded'
                WHEN r.company_id IS NULL OR r.rating IS NULL OR r.review_date IS NULL OR r.channel IS NULL
                     THEN 'missing_field'
                WHEN r.rating < 1 OR r.rating > 5 THEN 'rating_out_of_range'
                WHEN r.company_id NOT IN (SELECT company_id FROM silver_companies) THEN 'unknown_company'
           END AS reason
    FROM (SELECT DISTINCT * FROM review_rows) r
) WHERE reason IS NOT NULL
""")

REJECTED_POLICIES = with_warehouse("""
SELECT line_no, policy_id, reason FROM (
    SELECT r.line_no, r.policy_id,
           CASE WHEN r.policy_id IS NULL THEN 'missing_id'
                WHEN r.line_no < max(r.line_no) OVER (PARTITION BY r.policy_id) THEN 'superseded'
                WHEN r.company_id IS NULL OR r.premium_amount IS NULL OR r.start_date IS NULL THEN 'missing_field'
                WHEN r.premium_amount <= 0 THEN 'non_positive_premium'
                WHEN r.company_id NOT IN (SELECT company_id FROM silver_companies) THEN 'unknown_company'
           END AS reason
    FROM (SELECT DISTINCT * FROM policy_rows) r
) WHERE reason IS NOT NULL
""")


def _profile(table: str, feed: str, fields: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_strip(c)} = '') AS blank_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_strip(c)} <> {c}) AS padded_count, "
        f"count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in fields
    ]
    return "\nUNION ALL\n".join(parts)


BRONZE_PROFILE = with_warehouse(
    "\nUNION ALL\n".join([
        _profile("bronze_companies", "company_lines", ("company_id", "name", "industry", "city", "created_at")),
        _profile("review_feed", "review_feed", ("event_id", "company_id", "rating", "review_date", "channel")),
        _profile("policy_feed", "policy_feed", ("policy_id", "company_id", "premium_amount", "start_date", "status")),
    ])
)

ORPHAN_COMPANY_IDS = with_warehouse(f"""
SELECT feed, company_id, count(*) AS rows FROM (
    SELECT 'review_feed' AS feed, upper({_strip('company_id')}) AS company_id FROM review_feed
    UNION ALL
    SELECT 'policy_feed' AS feed, upper({_strip('company_id')}) AS company_id FROM policy_feed
)
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM silver_companies)
GROUP BY feed, company_id
""")

DUPLICATE_EVENT_REPORT = with_warehouse(f"""
SELECT event_id, count(*) AS copies, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       (count(DISTINCT rating) + CASE WHEN count(*) FILTER (WHERE rating IS NULL) > 0 THEN 1 ELSE 0 END) > 1
           AS ratings_differ
FROM (
    SELECT DISTINCT line_no, {_strip('event_id')} AS event_id, {_strip('rating')} AS rating FROM review_feed
)
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
""")

LATE_ARRIVALS = with_warehouse(f"""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 48 * 3600) AS late_rows,
       CAST(floor(max(delay) / 86400) AS BIGINT) AS max_delay_days
FROM (
    SELECT landed_at, (epoch_us(landed_at) - epoch_us({_ts('review_date')})) / 1000000.0 AS delay
    FROM (SELECT DISTINCT * FROM review_feed)
    WHERE {_ts('review_date')} IS NOT NULL
)
GROUP BY 1
""")

CHANNEL_NORMALIZATION_MAP = with_warehouse(f"""
SELECT channel AS raw_channel, {_token('channel')} AS cleaned_channel, count(*) AS rows
FROM review_feed GROUP BY channel
""")

SILVER_REFRESH = with_warehouse("""
SELECT 'companies' AS table_name, count(*) AS row_count FROM silver_companies
UNION ALL SELECT 'reviews', count(*) FROM silver_reviews
UNION ALL SELECT 'policies', count(*) FROM silver_policies
""")

_GOLD_COUNTS = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_company', count(*) FROM dim_company
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_policy_status', count(*) FROM dim_policy_status
UNION ALL SELECT 'fact_review', count(*) FROM fact_review
UNION ALL SELECT 'fact_policy_premium', count(*) FROM fact_policy_premium
"""

_MART_COUNTS = f"""
SELECT 'avg_rating_by_industry' AS mart, count(DISTINCT c.industry) AS row_count
FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key
UNION ALL
SELECT 'premium_sum_by_city_month', count(*) FROM (
    SELECT DISTINCT c.city, d.year, d.month FROM fact_policy_premium f
    JOIN dim_company c ON f.company_key = c.company_key JOIN dim_date d ON f.date_key = d.date_key)
UNION ALL
SELECT 'top_companies_by_rating_last_90_days', count(*) FROM ({_top_companies(
    "(SELECT max(d.date) FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key)")})
"""

GOLD_REFRESH = with_warehouse(_GOLD_COUNTS)
RUN_SQL_MARTS = with_warehouse(_MART_COUNTS)
RESUME_FROM_SILVER = with_warehouse(f"""
SELECT 'gold' AS layer, table_name, row_count FROM ({_GOLD_COUNTS})
UNION ALL SELECT 'mart', mart, row_count FROM ({_MART_COUNTS})
""")
FULL_REFRESH = with_warehouse(f"""
SELECT 'silver' AS layer, table_name, row_count FROM (
    SELECT 'companies' AS table_name, count(*) AS row_count FROM silver_companies
    UNION ALL SELECT 'reviews', count(*) FROM silver_reviews
    UNION ALL SELECT 'policies', count(*) FROM silver_policies)
UNION ALL SELECT 'gold', table_name, row_count FROM ({_GOLD_COUNTS})
UNION ALL SELECT 'mart', mart, row_count FROM ({_MART_COUNTS})
""")

LAND_RAW_FEEDS = """
SELECT 'company_lines' AS feed, count(*) AS records FROM company_lines
UNION ALL SELECT 'review_feed', count(*) FROM review_feed
UNION ALL SELECT 'policy_feed', count(*) FROM policy_feed
"""

GOLD_QUALITY_GATE = with_warehouse("""
SELECT 'not_null' AS "check", 'fact_review' AS table_name, 'date_key' AS column_name,
       count(*) FILTER (WHERE date_key IS NULL) AS violations FROM fact_review
UNION ALL SELECT 'not_null', 'fact_review', 'company_key', count(*) FILTER (WHERE company_key IS NULL) FROM fact_review
UNION ALL SELECT 'not_null', 'fact_review', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_review
UNION ALL SELECT 'not_null', 'fact_policy_premium', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_policy_premium
UNION ALL SELECT 'not_null', 'fact_policy_premium', 'company_key', count(*) FILTER (WHERE company_key IS NULL) FROM fact_policy_premium
UNION ALL SELECT 'not_null', 'fact_policy_premium', 'status_key', count(*) FILTER (WHERE status_key IS NULL) FROM fact_policy_premium
UNION ALL SELECT 'foreign_key', 'fact_review', 'date_key', count(DISTINCT date_key) FILTER (
    WHERE date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_review
UNION ALL SELECT 'foreign_key', 'fact_review', 'company_key', count(DISTINCT company_key) FILTER (
    WHERE company_key NOT IN (SELECT company_key FROM dim_company)) FROM fact_review
UNION ALL SELECT 'foreign_key', 'fact_policy_premium', 'date_key', count(DISTINCT date_key) FILTER (
    WHERE date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_policy_premium
UNION ALL SELECT 'foreign_key', 'fact_policy_premium', 'company_key', count(DISTINCT company_key) FILTER (
    WHERE company_key NOT IN (SELECT company_key FROM dim_company)) FROM fact_policy_premium
""")

CHECK_NOT_NULL = with_warehouse("""
SELECT 'fact_review' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM fact_review
UNION ALL SELECT 'fact_review', 'company_key', count(*) FILTER (WHERE company_key IS NULL) FROM fact_review
UNION ALL SELECT 'fact_review', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_review
UNION ALL SELECT 'fact_policy_premium', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_policy_premium
UNION ALL SELECT 'fact_policy_premium', 'company_key', count(*) FILTER (WHERE company_key IS NULL) FROM fact_policy_premium
UNION ALL SELECT 'fact_policy_premium', 'status_key', count(*) FILTER (WHERE status_key IS NULL) FROM fact_policy_premium
UNION ALL SELECT 'dim_company', 'valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM dim_company
""")


def _fk(fact: str, col: str, dim: str, dim_col: str) -> str:
    return (
        f"SELECT '{fact}' AS table_name, '{col}' AS column_name, '{dim}' AS dimension, "
        f"count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT {dim_col} FROM {dim})) AS violations FROM {fact}"
    )


CHECK_FOREIGN_KEY = with_warehouse("\nUNION ALL\n".join([
    _fk("fact_review", "date_key", "dim_date", "date_key"),
    _fk("fact_review", "company_key", "dim_company", "company_key"),
    _fk("fact_review", "channel_key", "dim_channel", "channel_key"),
    _fk("fact_policy_premium", "date_key", "dim_date", "date_key"),
    _fk("fact_policy_premium", "company_key", "dim_company", "company_key"),
    _fk("fact_policy_premium", "status_key", "dim_policy_status", "status_key"),
]))


def _dup(table: str, col: str, label: str | None = None, where: str = "TRUE") -> str:
    return (
        f"SELECT '{label or table}' AS table_name, '{col}' AS column_name, count(*) AS violations FROM "
        f"(SELECT {col} FROM {table} WHERE {where} GROUP BY {col} HAVING count(*) > 1)"
    )


CHECK_UNIQUE = with_warehouse("\nUNION ALL\n".join([
    _dup("dim_company", "company_key"),
    _dup("dim_channel", "channel_key"),
    _dup("dim_channel", "channel_name"),
    _dup("dim_policy_status", "status_key"),
    _dup("dim_policy_status", "status"),
    _dup("dim_date", "date_key"),
    _dup("fact_review", "review_key"),
    _dup("fact_review", "event_id"),
    _dup("fact_policy_premium", "policy_id"),
    _dup("dim_company", "company_id", "dim_company_current", "is_current"),
]))

CHECK_ONE_CURRENT = with_warehouse("""
SELECT company_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions
FROM dim_company GROUP BY company_id
""")

CHECK_CONTIGUOUS = with_warehouse("""
SELECT company_id, count(*) AS versions,
       count(*) FILTER (WHERE nxt IS NOT NULL AND (valid_to IS NULL OR nxt - valid_to <> 1)) AS violations
FROM (SELECT company_id, valid_to,
             lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from, company_key) AS nxt
      FROM dim_company)
GROUP BY company_id
""")

CHECK_ROW_COUNT = with_warehouse(f"""
SELECT table_name, row_count, CAST(1 AS BIGINT) AS lower, CAST(NULL AS BIGINT) AS upper, row_count >= 1 AS within
FROM ({_GOLD_COUNTS})
""")

DAILY_REVIEW_COUNTS = with_warehouse("""
SELECT d.date AS review_day, c.channel_name, count(*) AS review_count, avg(f.rating) AS avg_rating
FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_channel c ON f.channel_key = c.channel_key
GROUP BY d.date, c.channel_name
""")

RATING_DISTRIBUTION_BY_CHANNEL = with_warehouse("""
SELECT c.channel_name, f.rating, count(*) AS review_count
FROM fact_review f JOIN dim_channel c ON f.channel_key = c.channel_key
GROUP BY c.channel_name, f.rating
""")

MONTHLY_AVG_RATING_BY_CITY = with_warehouse(f"""
SELECT city, year, month, {_half_up('s', 'n')} AS avg_rating, n AS review_count
FROM (SELECT c.city, d.year, d.month, sum(f.rating) AS s, count(*) AS n
      FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key
      JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY c.city, d.year, d.month)
""")

PREMIUM_BY_STATUS_MONTH = with_warehouse("""
SELECT s.status, d.year, d.month,
       CAST(round(sum(CAST(f.premium_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS premium_sum,
       count(*) AS policy_count
FROM fact_policy_premium f JOIN dim_policy_status s ON f.status_key = s.status_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY s.status, d.year, d.month
""")

POLICY_STATUS_MIX_BY_INDUSTRY = with_warehouse("""
SELECT industry, status, n AS policy_count, n / sum(n) OVER (PARTITION BY industry) AS share
FROM (SELECT c.industry, s.status, count(*) AS n
      FROM fact_policy_premium f JOIN dim_company c ON f.company_key = c.company_key
      JOIN dim_policy_status s ON f.status_key = s.status_key
      GROUP BY c.industry, s.status)
""")

COMPANY_RATING_RANK_IN_INDUSTRY = with_warehouse("""
SELECT cur.industry, p.company_id, p.n AS review_count, p.s / p.n AS avg_rating,
       CAST(rank() OVER (PARTITION BY cur.industry ORDER BY p.s / p.n DESC) AS INTEGER) AS rank
FROM (SELECT c.company_id, sum(f.rating) AS s, count(*) AS n
      FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key
      GROUP BY c.company_id HAVING count(*) >= 5) p
JOIN (SELECT company_id, industry FROM dim_company WHERE is_current) cur ON p.company_id = cur.company_id
""")

PREMIUM_SHARE_BY_CITY = with_warehouse("""
SELECT city, n AS policy_count, CAST(round(s, 2) AS DOUBLE) AS premium_sum,
       CAST(s AS DOUBLE) / CAST(sum(s) OVER () AS DOUBLE) AS share
FROM (SELECT c.city, count(*) AS n, sum(CAST(f.premium_amount AS DECIMAL(24, 6))) AS s
      FROM fact_policy_premium f JOIN dim_company c ON f.company_key = c.company_key
      GROUP BY c.city)
""")

CHANNEL_MIX_BY_INDUSTRY_MONTH = with_warehouse("""
SELECT c.industry, d.year, d.month, ch.channel_name, count(*) AS review_count
FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key
JOIN dim_date d ON f.date_key = d.date_key JOIN dim_channel ch ON f.channel_key = ch.channel_key
GROUP BY c.industry, d.year, d.month, ch.channel_name
""")

REVIEW_VOLUME_BY_ISO_WEEK = with_warehouse("""
SELECT CAST(isoyear(d.date) AS INTEGER) AS iso_year, CAST(week(d.date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', d.date) AS DATE) AS week_start, count(*) AS review_count
FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2, 3
""")

WEEKDAY_RATING_PROFILE = with_warehouse(f"""
SELECT weekday_name, n AS review_count, {_half_up('s', 'n')} AS avg_rating
FROM (SELECT d.weekday_name, count(*) AS n, sum(f.rating) AS s
      FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.weekday_name)
""")

REVIEW_COMPANY_AS_OF = with_warehouse("""
SELECT f.event_id, d.date AS review_day, c.company_id, c.name AS company_name, c.city, c.industry,
       ch.channel_name, f.rating
FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_company c ON f.company_key = c.company_key JOIN dim_channel ch ON f.channel_key = ch.channel_key
""")

COMPANY_CHANGE_LOG = with_warehouse("""
, v AS (
    SELECT *, lag(name) OVER w AS p_name, lag(city) OVER w AS p_city, lag(industry) OVER w AS p_industry,
           row_number() OVER w AS pos
    FROM dim_company WINDOW w AS (PARTITION BY company_id ORDER BY valid_from, company_key)
)
SELECT company_key, 'name' AS attribute, company_id, valid_from, p_name AS old_value, name AS new_value
FROM v WHERE pos > 1 AND p_name IS DISTINCT FROM name
UNION ALL
SELECT company_key, 'city', company_id, valid_from, p_city, city FROM v WHERE pos > 1 AND p_city IS DISTINCT FROM city
UNION ALL
SELECT company_key, 'industry', company_id, valid_from, p_industry, industry
FROM v WHERE pos > 1 AND p_industry IS DISTINCT FROM industry
""")

CURRENT_COMPANIES = with_warehouse("""
SELECT company_id, company_key, name, city, industry, valid_from FROM dim_company WHERE is_current
""")

COMPANIES_AS_OF = with_warehouse("""
SELECT company_id, company_key, name, city, industry FROM dim_company
WHERE valid_from <= DATE '2025-06-30' AND (valid_to IS NULL OR DATE '2025-06-30' <= valid_to)
""")

COMPANY_VERSION_COUNTS = with_warehouse("""
SELECT company_id, count(*) AS versions, min(valid_from) AS first_valid_from,
       max(valid_from) FILTER (WHERE is_current) AS current_valid_from
FROM dim_company GROUP BY company_id
""")

REVIEW_COUNTS_BY_VERSION = with_warehouse("""
SELECT c.company_key, c.company_id, count(f.review_key) AS review_count, avg(f.rating) AS avg_rating
FROM dim_company c LEFT JOIN fact_review f ON f.company_key = c.company_key
GROUP BY c.company_key, c.company_id
""")

FIRST_LAST_REVIEW_PER_COMPANY = with_warehouse("""
SELECT c.company_id, min(d.date) AS first_review_day, max(d.date) AS last_review_day, count(*) AS review_count,
       CAST(max(d.date) - min(d.date) + 1 AS INTEGER) AS active_days
FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.company_id
""")

COMPANY_REVIEW_SUMMARY = with_warehouse(f"""
, r AS (SELECT c.company_id, count(*) AS n, sum(f.rating) AS s
           FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key GROUP BY c.company_id),
     p AS (SELECT c.company_id, count(*) AS n, sum(CAST(f.premium_amount AS DECIMAL(24, 6))) AS s
           FROM fact_policy_premium f JOIN dim_company c ON f.company_key = c.company_key GROUP BY c.company_id)
SELECT cur.company_id, cur.name, cur.city, cur.industry,
       coalesce(r.n, 0) AS review_count,
       CASE WHEN r.n > 0 THEN {_half_up('r.s', 'r.n')} END AS avg_rating,
       coalesce(p.n, 0) AS policy_count,
       CAST(round(p.s, 2) AS DOUBLE) AS premium_sum
FROM (SELECT * FROM dim_company WHERE is_current) cur
LEFT JOIN r ON cur.company_id = r.company_id LEFT JOIN p ON cur.company_id = p.company_id
""")

ROLLING_90D_COMPANY_RATING = with_warehouse("""
SELECT company_id, review_day,
       sum(n) OVER w AS review_count_91d, sum(s) OVER w / sum(n) OVER w AS avg_rating_91d
FROM (SELECT c.company_id, d.date AS review_day, count(*) AS n, sum(f.rating) AS s
      FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY c.company_id, d.date)
WINDOW w AS (PARTITION BY company_id ORDER BY review_day RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW)
""")

APPROX_TOP_REVIEWED_COMPANIES = with_warehouse("""
SELECT company_id, n AS review_count, n / (SELECT count(*) FROM fact_review) AS share
FROM (SELECT c.company_id, count(*) AS n FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key
      GROUP BY c.company_id)
WHERE n >= 0.01 * (SELECT count(*) FROM fact_review)
""")

RATING_VIEW = AVG_RATING_BY_INDUSTRY

PREMIUM_TIMESERIES = with_warehouse("""
, m AS (
    SELECT c.city, d.year, d.month,
           CAST(round(sum(CAST(f.premium_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS premium_sum,
           count(*) AS policy_count
    FROM fact_policy_premium f JOIN dim_company c ON f.company_key = c.company_key
    JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY c.city, d.year, d.month
)
SELECT city, year, month, make_date(year, month, 1) AS month_start, premium_sum, policy_count
FROM m WHERE city IN (SELECT DISTINCT city FROM m ORDER BY city LIMIT 5)
ORDER BY month_start, city
""")

TOP_COMPANIES_VIEW = with_warehouse(f"""
SELECT * FROM ({_top_companies("(SELECT max(d.date) FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key)")})
WHERE review_count_90d >= 10
ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
""")

_M1_SELECT = f"""
SELECT industry, {_half_up('s', 'n')} AS avg_rating, n AS review_count
FROM (SELECT c.industry, sum(f.rating) AS s, count(*) AS n
      FROM fact_review f JOIN dim_company c ON f.company_key = c.company_key GROUP BY c.industry)
"""
_M2_SELECT = """
SELECT c.city, d.year, d.month,
       CAST(round(sum(CAST(f.premium_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS premium_sum,
       count(*) AS policy_count
FROM fact_policy_premium f JOIN dim_company c ON f.company_key = c.company_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.city, d.year, d.month
"""
_M3_SELECT = _top_companies("(SELECT max(d.date) FROM fact_review f JOIN dim_date d ON f.date_key = d.date_key)")

KPI_TILES = with_warehouse(f"""
, m1 AS ({_M1_SELECT}), m2 AS ({_M2_SELECT}), m3 AS ({_M3_SELECT}),
ts AS (SELECT * FROM m2 WHERE city IN (SELECT DISTINCT city FROM m2 ORDER BY city LIMIT 5))
SELECT (SELECT count(DISTINCT industry) FROM m1) AS industry_count,
       coalesce((SELECT CAST(round(sum(CAST(premium_sum AS DECIMAL(24, 6))), 2) AS DOUBLE) FROM ts), 0.0)
           AS total_premium,
       (SELECT count(*) FROM m3 WHERE review_count_90d >= 10) AS top_company_count
""".replace("\n, m1", ", m1", 1))

FILTER_DOMAINS = with_warehouse(f"""
, m1 AS ({_M1_SELECT}), m2 AS ({_M2_SELECT}), m3 AS ({_M3_SELECT})
SELECT DISTINCT 'industry' AS domain, industry AS value FROM m1
UNION ALL SELECT DISTINCT 'city', city FROM m2
UNION ALL SELECT 'max_review_count_90d', CAST(max(review_count_90d) AS VARCHAR) FROM m3 HAVING count(*) > 0
""")

LATE_POLICY_ARRIVALS = with_warehouse(f"""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 5 * 86400) AS late_rows,
       CAST(floor(max(delay) / 86400) AS BIGINT) AS max_delay_days
FROM (
    SELECT landed_at, (epoch_us(landed_at) - epoch_us({_ts('start_date')})) / 1000000.0 AS delay
    FROM (SELECT DISTINCT * FROM policy_feed)
    WHERE {_ts('start_date')} IS NOT NULL
)
GROUP BY 1
""")

POLICY_STATUS_TRANSITIONS = with_warehouse("""
SELECT first_status, last_status, count(*) AS policies FROM (
    SELECT policy_id, count(*) AS copies,
           arg_min(status, line_no) AS first_status, arg_max(status, line_no) AS last_status
    FROM (SELECT DISTINCT line_no, policy_id,
                 CASE WHEN status IN ('active', 'lapsed', 'cancelled', 'pending') THEN status ELSE 'unknown' END AS status
          FROM policy_rows WHERE policy_id IS NOT NULL)
    GROUP BY policy_id HAVING count(*) >= 2
)
GROUP BY first_status, last_status
""")
