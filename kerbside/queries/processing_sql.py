"""Reference SQL for the queries in :mod:`kerbside.queries.processing`."""

from kerbside.queries.shared_sql import (
    CENTER,
    GRID_CELL,
    date_spine,
    count_on_day,
    distinct_days,
    planar_distance,
    statement,
    utm,
)

BRONZE_INGESTION = statement(f"""
    SELECT unnest(['orders', 'drivers', 'roads']) AS dataset, run_date,
           unnest([coalesce(order_rows, 0), {count_on_day("bronze_drivers")},
                   coalesce(road_elements, 0)]) AS record_count,
           coalesce(passed, false) AS day_passed
    FROM {date_spine("bronze_orders", "bronze_drivers", "bronze_roads", "order_manifests")} d
    LEFT JOIN day_volumes USING (run_date)""")

SILVER_ORDERS = statement(
    "FROM clean_orders WHERE run_date IN (SELECT run_date FROM drop_rates WHERE drop_rate <= 5)"
)

SILVER_ROADS = statement("SELECT * EXCLUDE (extract_id, place) FROM road_entries")

GOLD_ORDERS_SPATIAL = statement(
    f"""
    SELECT run_date, order_id, district, priority, lat, lon, weight_kg, delivery_window_start, delivery_window_end,
           {planar_distance("p", "center")} / 1000 AS dist_from_center_km, {GRID_CELL} AS grid_cell
    FROM (SELECT *, {utm("lat", "lon")} AS p, {utm(*CENTER)} AS center FROM clean_orders)"""
)

# Excludes the coverage area because its text format is unspecified; its vertices are tested separately.
HOTSPOT_CENTERS = statement(
    "SELECT * EXCLUDE (center), center.x AS center_x, center.y AS center_y, 32636 AS srid FROM day_hotspots"
)

SILVER_GOLD_RUN = statement(
    f"""
    SELECT run_date,
           CASE WHEN drop_rate IS NULL THEN 'no_orders' WHEN drop_rate > 5 THEN 'drop_rate_failed'
                ELSE 'ok' END AS status,
           {count_on_day("bronze_orders")} AS raw_orders,
           CASE WHEN drop_rate <= 5 THEN {count_on_day("clean_orders")} ELSE 0 END AS silver_orders,
           {count_on_day("road_entries")} AS silver_roads,
           CASE WHEN drop_rate <= 5 THEN {count_on_day("clean_orders")} ELSE 0 END AS gold_orders,
           CASE WHEN drop_rate <= 5 THEN {count_on_day("day_hotspots")} ELSE 0 END AS hotspots
    FROM {distinct_days("bronze_orders", "bronze_roads")} d LEFT JOIN drop_rates USING (run_date)"""
)

# Excludes the two counts that depend on the planned routes.
DAILY_RUN_COUNTS = statement(f"""
    SELECT run_date, status, {count_on_day("(FROM checked_orders WHERE len(violations) > 0)")} AS invalid_orders,
           CASE WHEN status <> 'volume_failed' THEN {count_on_day("road_entries")} ELSE 0 END AS silver_roads,
           CASE WHEN status = 'ok' THEN {count_on_day("clean_orders")} ELSE 0 END AS silver_orders,
           CASE WHEN status = 'ok' THEN {count_on_day("day_hotspots")} ELSE 0 END AS hotspots,
           {count_on_day("gated_first_days")} AS orders_inserted
    FROM day_statuses d""")

SILVER_BACKFILL = statement("""
    SELECT run_date, count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) AS distinct_orders, rebuilt
    FROM (SELECT *, run_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16' AS rebuilt FROM checked_orders)
    WHERE run_date <> DATE '2025-03-20' AND NOT list_has_any(violations, ['order_id', 'lat', 'lon'])
      AND NOT (rebuilt AND len(violations) > 0)
    GROUP BY run_date, rebuilt""")

PSEUDONYMIZED_ORDERS = statement("""
    SELECT run_date, left(sha256('delivery_salt_2024:' || order_id), 16) AS order_pseudonym, lat, lon, district,
           priority, weight_kg, created_at
    FROM clean_orders""")
