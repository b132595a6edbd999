"""Reference SQL for the queries in :mod:`kerbside.queries.quality`."""

from kerbside.queries.shared_sql import (
    IN_AREA,
    count_on_day,
    distinct_days,
    failed_rules,
    statement,
)

ORDER_CONTRACT_VIOLATIONS = statement(
    """
    SELECT run_date, order_id, violations FROM checked_orders WHERE len(violations) > 0"""
)

_DRIVER_VIOLATIONS = failed_rules(
    driver_id="driver_id IS NOT NULL",
    lat="lat BETWEEN 29.5e0 AND 30.5e0",
    lon="lon BETWEEN 31.0e0 AND 31.8e0",
    capacity_kg="capacity_kg > 0 AND NOT isnan(capacity_kg)",
    status="status IN ('available', 'busy', 'offline')",
    district="district IS NOT NULL",
)

DRIVER_CONTRACT_VIOLATIONS = f"""
    SELECT run_date, driver_id, {_DRIVER_VIOLATIONS} AS violations FROM bronze_drivers WHERE len(violations) > 0"""

ROAD_EXTRACT_VALIDATION = """
    SELECT extract_id, run_date, coalesce(len(elements), 0) AS element_count, coalesce(len(gaps), 0) AS missing_ids,
           gaps[1]::INT AS first_missing,
           CASE WHEN elements IS NULL THEN 'missing_elements' WHEN len(elements) = 0 THEN 'empty'
                WHEN len(gaps) > 0 THEN 'missing_id' ELSE 'ok' END AS verdict
    FROM (SELECT *, [i FOR i IN range(1, len(elements) + 1) IF elements[i].id IS NULL] AS gaps FROM bronze_roads)"""

BRONZE_VOLUME_GATE = statement("FROM day_volumes")

SILVER_QUALITY_GATES = statement(
    f"""
    SELECT run_date, 'drop_rate' AS check_name, 'hard' AS severity, drop_rate AS observed, 5e0 AS threshold,
           drop_rate <= 5 AS passed
    FROM drop_rates
    UNION ALL
    SELECT run_date, 'null_coordinates', 'hard', 100 * count(*) FILTER (lat IS NULL OR lon IS NULL) / count(*) AS share,
           1, share < 1
    FROM bronze_orders GROUP BY run_date
    UNION ALL
    SELECT run_date, 'bounds', 'hard', strays, 0, strays = 0
    FROM (SELECT run_date, {count_on_day(f"(FROM clean_orders WHERE NOT {IN_AREA})")} AS strays FROM drop_rates d)"""
)

GOLD_QUALITY_GATES = statement(
    """
    SELECT run_date, 'order_coverage' AS check_name, 'soft' AS severity, uncovered::DOUBLE AS observed,
           0e0 AS threshold, uncovered = 0 AS passed
    FROM measures
    UNION ALL SELECT run_date, 'route_length', 'soft', longest_km, 200, longest_km < 200 FROM measures""",
    measures=f"""
    SELECT run_date,
           {count_on_day("(FROM clean_orders ANTI JOIN planned_stops USING (run_date, order_id))")} AS uncovered,
           (SELECT coalesce(max(total_distance_m), 0) / 1000
            FROM current_plans t WHERE t.run_date = d.run_date) AS longest_km
    FROM {distinct_days("clean_orders", "current_plans")} d""",
)

SERVING_CONSTRAINT_AUDIT = statement("""
    SELECT 'orders' AS table_name,
           unnest(['primary_key', 'location_not_null', 'priority_check', 'district_length']) AS rule_name,
           count(*) AS rows_checked,
           unnest([count(*) - count(DISTINCT order_id), count(*) FILTER (lat IS NULL OR lon IS NULL),
                   count(*) FILTER (priority NOT IN ('high', 'medium', 'low')),
                   count(*) FILTER (length(district) > 50)]) AS violations
    FROM bronze_orders
    UNION ALL
    SELECT 'drivers', unnest(['primary_key', 'location_not_null']), count(*),
           unnest([count(*) - count(DISTINCT run_date || driver_id), count(*) FILTER (lat IS NULL OR lon IS NULL)])
    FROM bronze_drivers
    UNION ALL
    SELECT 'routes', 'driver_reference', count(*),
           count(*) FILTER (driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM final_fleet))
    FROM route_plans""")

ORDER_RECONCILIATION = statement(
    """
    SELECT run_date, count(*) AS raw_rows, count(*) FILTER (class = 1) AS missing_position,
           count(*) FILTER (class = 2) AS outside_box, count(*) FILTER (class = 3) AS missing_id,
           count(*) FILTER (class = 4) AS same_day_copies, count(*) FILTER (class = 5) AS already_loaded,
           count(*) FILTER (class = 6) AS loaded
    FROM classes GROUP BY run_date""",
    classes=f"""
    SELECT run_date, coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY fault, order_id, run_date) > 1 THEN 4
                                          WHEN run_date > min(run_date) OVER (PARTITION BY fault, order_id) THEN 5
                                          ELSE 6 END) AS class
    FROM (SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 1 WHEN NOT {IN_AREA} THEN 2
                         WHEN order_id IS NULL THEN 3 END AS fault FROM bronze_orders)""",
)

ROUTING_INPUT_CHECKS = statement(f"""
    SELECT *, CASE WHEN order_count = 0 THEN 'no_orders' WHEN driver_count = 0 THEN 'no_drivers'
                   WHEN driver_count > order_count THEN 'surplus_drivers' ELSE 'ok' END AS status,
           status IN ('surplus_drivers', 'ok') AS can_plan
    FROM (SELECT run_date, {count_on_day("clean_orders")} AS order_count,
                 {count_on_day("available_reports")} AS driver_count,
                 {count_on_day("(FROM bronze_orders WHERE order_id IS NULL OR lat IS NULL OR lon IS NULL)")}
                 AS incomplete_rows
          FROM {distinct_days("bronze_orders", "bronze_drivers")} d)""")
