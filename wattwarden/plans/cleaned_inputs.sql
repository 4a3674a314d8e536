-- The cleaned inputs that the DuckDB statements in the sql folders build on.
WITH
-- One row per consumer and day; kwh is null where the cell is no finite number.
cells AS (
    SELECT cons_no,
           CASE WHEN flag = 'Theft' THEN 1
                WHEN regexp_full_match(trim(flag), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND abs(try_cast(flag AS DOUBLE) - 1) < 0.5 THEN 1
                ELSE 0 END AS label,
           strptime(day_name, 'd_%Y_%m_%d')::DATE AS reading_date,
           CASE WHEN regexp_full_match(trim(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS kwh
    FROM consumption_wide
    UNPIVOT INCLUDE NULLS (cell FOR day_name IN (COLUMNS(* EXCLUDE (cons_no, flag))))
),
consumers AS (
    SELECT cons_no, label, avg(kwh) AS mean_consumption, max(kwh) AS peak_usage, min(kwh) AS min_usage,
           stddev_pop(kwh) AS std_consumption, max(kwh) - min(kwh) AS usage_range,
           count(*) FILTER (kwh = 0) AS zero_day_count, count(*) FILTER (kwh IS NULL) AS missing_day_count
    FROM cells
    GROUP BY cons_no, label
),
scored_consumers AS (
    SELECT cons_no, label, mean_consumption,
           (mean_consumption - avg(mean_consumption) OVER ())
               / coalesce(nullif(stddev_pop(mean_consumption) OVER (), 0), 1) AS z_score
    FROM consumers
),
-- Each reading once, with its load, its UTC date and the zone that it lies in.
readings AS (
    SELECT r.*, timezone('UTC', r.ts)::DATE AS reading_date, z.city, z.area, z.id_prefix,
           CASE WHEN regexp_full_match(trim(current_load), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(current_load AS DOUBLE))
                THEN try_cast(current_load AS DOUBLE) END AS load_kw
    FROM meter_readings r
    LEFT JOIN city_zones z ON r.lat BETWEEN z.lat_min AND z.lat_max AND r.lng BETWEEN z.lng_min AND z.lng_max
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY z.city) = 1
),
-- The readings with meter and time. delta_units is load * 7/3600, rounded half-even in whole numbers.
metered_readings AS (
    SELECT * EXCLUDE (scaled),
           ((sign(scaled) * ((abs(scaled) + 179999999 + abs(scaled) // 360000000 % 2) // 360000000))
               ::DECIMAL(20, 0) * 0.0001)::DECIMAL(20, 4) AS delta_units
    FROM (SELECT *, round(coalesce(load_kw, 0) * 1e9)::HUGEINT * 7 AS scaled FROM readings)
    WHERE meter_id IS NOT NULL AND ts IS NOT NULL
),
-- The periods between register reads. 17% of the energy charge is 8.5 cents per cent of a unit.
periods AS (
    SELECT meter_id, period_start, period_end, previous_reading, current_reading, cents IS NULL AS rejected,
           (cents * 0.01)::DECIMAL(18, 2) AS units,
           (cents * 0.5)::DECIMAL(18, 2) AS energy_charges,
           (round_even(cents::DOUBLE * 8.5, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS tax_amount,
           (CASE WHEN cents IS NOT NULL THEN 150 END)::DECIMAL(18, 2) AS fixed_charges,
           (energy_charges + tax_amount + fixed_charges)::DECIMAL(18, 2) AS total_bill
    FROM (
        SELECT meter_id, lag(ts) OVER w AS period_start, ts AS period_end,
               lag(max(register_kwh)) OVER w AS previous_reading, max(register_kwh) AS current_reading,
               CASE WHEN current_reading >= previous_reading
                    THEN round((current_reading - previous_reading) * 100)::BIGINT END AS cents
        FROM register_reads
        WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND isfinite(register_kwh)
        GROUP BY meter_id, ts
        WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
    )
    WHERE period_start IS NOT NULL
),
statements_in_force AS (
    SELECT *, date_trunc('month', timezone('UTC', ts))::DATE AS month_start
    FROM usage_history
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, month_start ORDER BY ts DESC, usage_id DESC) = 1
),
log_statistics AS (
    SELECT meter_id, count(*) AS total_events, count(*) FILTER (status = 'Theft') AS theft_events,
           count(*) FILTER (is_critical) AS critical_events,
           sum(CASE WHEN isfinite(load_value) THEN load_value ELSE 0 END) / count(*) AS avg_load,
           max(ts) AS last_ts
    FROM meter_logs
    WHERE meter_id IS NOT NULL
    GROUP BY meter_id
),
shown_resolved_faults AS (
    SELECT * REPLACE (coalesce(meter_id, '—') AS meter_id)
    FROM faults f
    WHERE status = 'Resolved'
      AND NOT EXISTS (FROM app_actions a WHERE a.kind = 'archive' AND a.meter_id = coalesce(f.meter_id, '—'))
),
-- Each meter's fault actions, numbered in the order in which they apply.
fault_actions AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, action_id) AS step,
           CASE WHEN contains(report_text, 'HIGH LOAD') THEN 'HIGH_LOAD'
                WHEN contains(report_text, 'NO LOAD') THEN 'NO_LOAD' ELSE 'POWER_FAULT' END AS fault_type
    FROM (SELECT DISTINCT * FROM app_actions)
    WHERE meter_id IS NOT NULL AND kind IN ('report', 'resolve', 'acknowledge')
),
-- The actions replayed one by one from an empty desk; report_id is the report that an action affected.
replayed_actions AS (
    WITH RECURSIVE desk(meter_id, step, report_id, pending, unmarked) AS (
        SELECT DISTINCT meter_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, []::BIGINT[] FROM fault_actions
        UNION ALL
        SELECT a.meter_id, a.step,
               CASE kind WHEN 'report' THEN CASE WHEN pending IS NULL THEN action_id END
                         WHEN 'resolve' THEN pending ELSE unmarked[1] END,
               CASE kind WHEN 'report' THEN coalesce(pending, action_id) WHEN 'acknowledge' THEN pending END,
               CASE WHEN kind = 'resolve' AND pending IS NOT NULL THEN list_append(unmarked, pending)
                    WHEN kind = 'acknowledge' THEN unmarked[2:] ELSE unmarked END
        FROM desk d JOIN fault_actions a ON a.meter_id = d.meter_id AND a.step = d.step + 1
    )
    SELECT a.*, report_id FROM fault_actions a JOIN desk USING (meter_id, step)
)
