"""Reference SQL for the queries of :mod:`kerbside.queries.serving`."""

from kerbside.queries.shared_sql import (
    GRID_CELL,
    parse_clock_minutes,
    count_on_day,
    distinct_days,
    geodesic,
    divide_half_up,
    haversine,
    length,
    planar_distance,
    projected,
    statement,
    utm,
)

_REFERENCE_POINT = "30.06e0", "31.24e0"

SERVING_LOAD = statement(
    f"""
    SELECT run_date, {count_on_day("clean_drivers")} AS drivers_offered,
           {count_on_day("newcomers")} AS drivers_inserted,
           {count_on_day("clean_orders")} AS orders_offered, {count_on_day("loaded_orders")} AS orders_inserted,
           {count_on_day("current_plans")} AS routes_loaded
    FROM {distinct_days("bronze_orders", "bronze_drivers", "route_plans")} d""",
    newcomers="""
        SELECT min(run_date) AS run_date
        FROM clean_drivers ANTI JOIN stored_drivers USING (driver_id) GROUP BY driver_id""",
)

DATABASE_DAILY_LOAD = statement(
    f"""
    SELECT run_date, orders_rejected, routes_rejected, drivers_last_updated, order_count, route_count,
           CASE WHEN route_count > 0 THEN run_date::TIMESTAMP END AS routes_created_at,
           CASE WHEN order_count > 0 THEN {divide_half_up("metres", "1000", 2)} END AS total_km_driven,
           CASE WHEN order_count > 0 THEN {divide_half_up("order_count", "route_count", 1)} END AS avg_orders_per_driver
    FROM (SELECT run_date, {count_on_day("clean_orders")} - {count_on_day("accepted_orders")} AS orders_rejected,
                 {count_on_day("current_plans")} - {count_on_day("accepted_plans")} AS routes_rejected,
                 (SELECT count(*) FROM final_fleet WHERE last_updated_at = d.run_date) AS drivers_last_updated,
                 {count_on_day("inserted_orders")} AS order_count, {count_on_day("accepted_plans")} AS route_count,
                 (SELECT sum(total_distance_m) FROM accepted_plans p WHERE p.run_date = d.run_date) AS metres
          FROM {distinct_days("bronze_orders", "bronze_drivers", "route_plans")} d)""",
    accepted_orders="""
        FROM clean_orders
        WHERE coalesce(priority IN ('high', 'medium', 'low'), true) AND coalesce(length(district) <= 50, true)""",
    inserted_orders="SELECT min(run_date) AS run_date FROM accepted_orders GROUP BY order_id",
    accepted_plans="""
        FROM current_plans p
        WHERE driver_id IN (SELECT driver_id FROM stored_drivers)
           OR EXISTS (FROM clean_drivers c WHERE c.driver_id = p.driver_id AND c.run_date <= p.run_date)""",
)

DRIVER_UPSERT = statement("FROM final_fleet")

ORDER_INSERT = statement(f"""
    SELECT order_id, run_date, lat, lon, district, priority, weight_kg, created_at,
           run_date + to_minutes({parse_clock_minutes("delivery_window_start")}) AS window_start,
           run_date + to_minutes({parse_clock_minutes("delivery_window_end")}) AS window_end
    FROM loaded_orders""")

ROUTE_LOAD = statement("""
    SELECT run_date, driver_id, left(sha256(run_date || ':' || driver_id), 32) AS route_id, plan_id, stop_count,
           to_json(stops)::VARCHAR AS stop_sequence,
           CASE WHEN len(kept) >= 2 THEN [{lon: s.lon, lat: s.lat} FOR s IN kept] END AS route_geometry,
           total_distance_m,
           (SELECT sum(leg_min)::BIGINT FROM plan_legs l WHERE l.plan_id = p.plan_id) AS total_duration_min
    FROM current_plans p""")

DAILY_KPIS = statement("FROM day_kpis")

DAY_ORDER_POINTS = statement("""
    SELECT order_id, run_date, lat, lon FROM loaded_orders
    WHERE run_date IN (DATE '2025-03-12', DATE '2025-03-20', DATE '2025-04-06')""")

ROUTE_GEOMETRY_EXPORT = statement(
    f"""
    SELECT run_date, driver_id,
           'LINESTRING(' || array_to_string([printf('%.6f %.6f', s.lon, s.lat) FOR s IN kept], ', ') || ')' AS wkt,
           to_json({{type: 'LineString', coordinates: [[s.lon, s.lat] FOR s IN kept]}})::VARCHAR AS geojson,
           len(kept)::INT AS vertex_count, {length("xy")} AS length_m
    FROM (SELECT *, {projected("kept")} AS xy FROM current_plans WHERE len(kept) >= 2)"""
)

SERVING_DATABASE_EXPORT = statement(
    """
    SELECT 'drivers' AS table_name, count(*) AS row_count, count(*) AS distinct_keys,
           count(*) - count(lat + lon) AS null_geometries
    FROM final_fleet
    UNION ALL SELECT 'orders', count(*), count(*), count(*) - count(lat + lon) FROM loaded_orders
    UNION ALL SELECT 'routes', count(*), count(*), count(*) FILTER (len(kept) < 2) FROM current_plans"""
)

SPATIAL_SQL_REPORT = statement(f"""
    SELECT order_id, run_date, {haversine("lat", "lon", *_REFERENCE_POINT)} AS haversine_m, {planar_distance("p", "probe")} AS utm_m,
           {geodesic("lat", "lon", *_REFERENCE_POINT)} AS geodesic_m, p.x AS easting, p.y AS northing, {GRID_CELL} AS grid_cell
    FROM (SELECT *, {utm("lat", "lon")} AS p, {utm(*_REFERENCE_POINT)} AS probe FROM loaded_orders)
    WHERE haversine_m <= 2000""")

ADHOC_SERVING_SQL = statement(
    f"""
    SELECT run_date, total_orders, {count_on_day("(FROM loaded_orders WHERE priority = 'high')")} AS priority_orders,
           active_drivers, {count_on_day("long_plans")} AS long_routes,
           {count_on_day("(FROM long_plans WHERE capacity_kg <= 20)")} AS by_small_vehicles
    FROM day_kpis d""",
    long_plans="FROM current_plans JOIN final_fleet USING (driver_id) WHERE total_distance_m >= 50000",
)
