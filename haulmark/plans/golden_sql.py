"""Reference SQL (DuckDB dialect) for the golden record and its building blocks.

Each constant computes the same rows as the plan of the same name, over views
named like the raw tables. Tests run both and compare. Rounding is written
as exact integer arithmetic, mirroring the plans.
"""

PAYMENT_METRICS_SQL = """
SELECT broker_id,
       count(*) AS total_invoices,
       sum(invoice_amount)::DECIMAL(28,2) AS total_factored_amount,
       sign(sum(invoice_amount * 100)::HUGEINT)
         * ((2 * abs(sum(invoice_amount * 100)::HUGEINT) + count(invoice_amount))
            // (2 * count(invoice_amount))) / 100.0 AS avg_invoice_amount,
       avg(payment_received_date - invoice_date)::DOUBLE AS avg_days_to_pay,
       count(*) FILTER (WHERE payment_received_date - invoice_date > 45) AS late_payment_count,
       count(*) FILTER (WHERE status = 'DISPUTED') AS disputed_invoices,
       coalesce(sum(CASE WHEN payment_received_date IS NULL THEN invoice_amount ELSE 0 END), 0)
         ::DECIMAL(28,2) AS outstanding_amount
FROM invoice_transactions
WHERE broker_id IS NOT NULL
GROUP BY broker_id
"""

_MODE_CTES = """
origin_counts AS (
  SELECT broker_id, origin_city AS v,
         row_number() OVER (PARTITION BY broker_id ORDER BY count(*) DESC, origin_city) AS rn
  FROM invoice_transactions
  WHERE broker_id IS NOT NULL AND origin_city IS NOT NULL
  GROUP BY broker_id, origin_city),
dest_counts AS (
  SELECT broker_id, destination_city AS v,
         row_number() OVER (PARTITION BY broker_id ORDER BY count(*) DESC, destination_city) AS rn
  FROM invoice_transactions
  WHERE broker_id IS NOT NULL AND destination_city IS NOT NULL
  GROUP BY broker_id, destination_city),
lanes AS (
  SELECT broker_id,
         count(DISTINCT origin_city || '-' || destination_city) AS unique_lanes,
         sum(miles) AS miles_sum, count(miles) AS miles_n
  FROM invoice_transactions
  WHERE broker_id IS NOT NULL
  GROUP BY broker_id)
"""

LANE_ANALYSIS_SQL = f"""
WITH {_MODE_CTES}
SELECT l.broker_id, l.unique_lanes, o.v AS primary_origin, d.v AS primary_destination,
       CASE WHEN l.miles_n > 0 THEN
         (sign(l.miles_sum) * ((2 * abs(l.miles_sum) + l.miles_n) // (2 * l.miles_n)))::DOUBLE
       END AS avg_haul_miles
FROM lanes l
LEFT JOIN origin_counts o ON o.broker_id = l.broker_id AND o.rn = 1
LEFT JOIN dest_counts d ON d.broker_id = l.broker_id AND d.rn = 1
"""

_CELL_CTES = """
pts AS (
  SELECT broker_id, coalesce(destination_state, 'UNK') AS st,
         6371.0088 * radians(origin_longitude) AS x,
         6371.0088 * sin(radians(origin_latitude)) AS y
  FROM load_postings
  WHERE origin_latitude IS NOT NULL AND origin_longitude IS NOT NULL),
ax AS (
  SELECT broker_id, st,
         (sqrt(3.0) / 3.0 * x - y / 3.0) / 26.1 AS q,
         (2.0 / 3.0 * y) / 26.1 AS r
  FROM pts),
cu AS (
  SELECT broker_id, st, q, r, -q - r AS s,
         floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs
  FROM ax),
cells AS (
  SELECT broker_id, st,
         CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s)
              THEN -rr - rs ELSE rq END AS cq,
         CASE WHEN NOT (abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s))
                   AND abs(rr - r) > abs(rs - s)
              THEN -rq - rs ELSE rr END AS cr
  FROM cu)
"""

GEO_LANE_DENSITY_SQL = f"""
WITH {_CELL_CTES}
SELECT broker_id,
       count(DISTINCT (cq, cr)) AS origin_cells,
       count(DISTINCT (cq, cr, st)) AS lane_density
FROM cells
GROUP BY broker_id
"""

LATEST_WEATHER_SQL = """
SELECT city_name, date_valid_std, postal_code, weather_risk_level,
       avg_temp_f, max_wind_mph, precipitation_in
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name
                               ORDER BY date_valid_std DESC, postal_code) AS rn
  FROM texas_weather)
WHERE rn = 1
"""

GOLDEN_RECORD_SQL = f"""
WITH {_MODE_CTES},
{_CELL_CTES},
pay AS (
  SELECT broker_id,
         count(*) AS total_invoices,
         sum(invoice_amount) AS total_factored_amount,
         sum(invoice_amount * 100)::HUGEINT AS cents, count(invoice_amount) AS amount_n,
         sum(payment_received_date - invoice_date) AS lag_sum,
         count(payment_received_date - invoice_date) AS paid_n,
         count(*) FILTER (WHERE payment_received_date - invoice_date > 45) AS late_payment_count,
         count(*) FILTER (WHERE status = 'DISPUTED') AS disputed_invoices,
         sum(CASE WHEN payment_received_date IS NULL THEN invoice_amount ELSE 0 END)
           AS outstanding_amount
  FROM invoice_transactions
  WHERE broker_id IS NOT NULL
  GROUP BY broker_id),
geo AS (
  SELECT broker_id, count(DISTINCT (cq, cr)) AS origin_cells,
         count(DISTINCT (cq, cr, st)) AS lane_density
  FROM cells GROUP BY broker_id),
lw AS ({LATEST_WEATHER_SQL}),
base AS (
  SELECT b.*, p.*, l.unique_lanes, l.miles_sum, l.miles_n,
         o.v AS primary_origin, d.v AS primary_destination,
         g.origin_cells, g.lane_density,
         coalesce(p.lag_sum, 0) AS lag_s, coalesce(p.paid_n, 0) AS paid_c
  FROM broker_profiles b
  LEFT JOIN pay p ON p.broker_id = b.broker_id
  LEFT JOIN lanes l ON l.broker_id = b.broker_id
  LEFT JOIN origin_counts o ON o.broker_id = b.broker_id AND o.rn = 1
  LEFT JOIN dest_counts d ON d.broker_id = b.broker_id AND d.rn = 1
  LEFT JOIN geo g ON g.broker_id = b.broker_id),
enriched AS (
  SELECT base.*, w.weather_risk_level AS current_weather_risk,
         w.avg_temp_f AS origin_temp_f, w.max_wind_mph AS origin_wind_mph,
         (paid_c > 0 AND lag_s > 60 * paid_c) AS days_gt_60,
         (paid_c > 0 AND lag_s > 45 * paid_c) AS days_gt_45
  FROM base
  LEFT JOIN lw w ON w.city_name = split_part(base.primary_origin, ',', 1))
SELECT broker_id, broker_name, mc_number, hq_state, credit_score, factoring_type,
       factoring_rate_pct, relationship_start, status AS broker_status,
       coalesce(total_invoices, 0) AS total_invoices,
       coalesce(total_factored_amount, 0)::DECIMAL(28,2) AS total_factored_amount,
       coalesce(sign(cents) * ((2 * abs(cents) + amount_n) // (2 * amount_n)) / 100.0, 0)::DOUBLE
         AS avg_invoice_amount,
       coalesce(CASE WHEN paid_c > 0 THEN
         sign(lag_s) * ((20 * abs(lag_s) + paid_c) // (2 * paid_c)) / 10.0 END, 0)::DOUBLE
         AS avg_days_to_pay,
       coalesce(late_payment_count, 0) AS late_payment_count,
       coalesce(disputed_invoices, 0) AS disputed_invoices,
       coalesce(outstanding_amount, 0)::DECIMAL(28,2) AS outstanding_amount,
       coalesce(unique_lanes, 0) AS unique_lanes,
       primary_origin, primary_destination,
       coalesce(CASE WHEN miles_n > 0 THEN
         sign(miles_sum) * ((2 * abs(miles_sum) + miles_n) // (2 * miles_n)) END, 0)::DOUBLE
         AS avg_haul_miles,
       coalesce(lane_density, 0) AS lane_density,
       coalesce(origin_cells, 0) AS origin_cells,
       double_broker_flag, dispute_count,
       CASE WHEN double_broker_flag THEN 'CRITICAL'
            WHEN dispute_count >= 5 OR coalesce(disputed_invoices, 0) >= 3 THEN 'HIGH'
            WHEN credit_score < 500 OR days_gt_60 THEN 'MEDIUM'
            ELSE 'LOW' END AS fraud_risk_level,
       current_weather_risk, origin_temp_f, origin_wind_mph,
       (CASE WHEN credit_score < 400 THEN 40 WHEN credit_score < 550 THEN 25
             WHEN credit_score < 700 THEN 10 ELSE 0 END
        + CASE WHEN days_gt_60 THEN 25 WHEN days_gt_45 THEN 15 ELSE 0 END
        + CASE WHEN double_broker_flag THEN 30 ELSE 0 END
        + CASE WHEN current_weather_risk = 'HIGH' THEN 10
               WHEN current_weather_risk = 'MEDIUM' THEN 5 ELSE 0 END)::INTEGER
         AS composite_risk_score,
       current_timestamp AS last_refreshed
FROM enriched
"""
