"""Reference SQL for the final state of the live tables in :mod:`kerbside.queries.live`."""

from kerbside.queries.shared_sql import (
    GRID_CELL,
    leg_distance,
    statement,
    match_points_to_zones,
)

STREAM_CLEAN_ORDERS = statement("FROM clean_orders")

STREAM_DAILY_KPIS = statement("FROM day_kpis")

STREAM_DISTRICT_DEMAND = statement("""
    SELECT date_trunc('hour', created_at) AS window_start, district, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (priority = 'high') AS high_priority_orders
    FROM usable_orders WHERE created_at IS NOT NULL GROUP BY ALL""")

STREAM_ORDER_TRACKING = statement(
    """
    SELECT run_date, order_id,
           CASE WHEN bool_or(outcome = 'delivered') THEN 'delivered' WHEN count(scan_id) > 0 THEN 'attempted'
                ELSE 'open' END AS state,
           count(DISTINCT scan_id) AS scan_count, min(scanned_at) FILTER (outcome = 'delivered') AS delivered_at,
           first(driver_id ORDER BY scanned_at, scan_id) FILTER (outcome = 'delivered') AS driver_id
    FROM clean_orders LEFT JOIN delivery_scans USING (run_date, order_id) GROUP BY run_date, order_id"""
)

STREAM_DRIVER_POSITIONS = statement("""
    SELECT driver_id, ping_id, pinged_at, lat, lon, coalesce(status, 'available') AS status
    FROM ordered_fixes QUALIFY fix_no = max(fix_no) OVER (PARTITION BY driver_id)""")

STREAM_DRIVER_DENSITY = statement(f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, pinged_at) - to_minutes(back) AS window_start, {GRID_CELL} AS grid_cell,
           count(*) AS fix_count, count(DISTINCT driver_id) AS driver_count,
           count(DISTINCT driver_id) FILTER (coalesce(status, 'available') = 'available') AS available_drivers
    FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ordered_fixes) GROUP BY ALL""")

STREAM_DRIVER_SHIFTS = statement(
    """
    SELECT driver_id, min(pinged_at) AS shift_start, max(pinged_at) AS shift_end, count(*) AS fix_count,
           coalesce(sum(step_m), 0)::BIGINT AS distance_m
    FROM (SELECT *, count(*) FILTER (step_m IS NULL) OVER (PARTITION BY driver_id ORDER BY fix_no) AS shift_no
          FROM steps)
    GROUP BY driver_id, shift_no""",
    steps=f"""
    SELECT b.*, {leg_distance("a.lat", "a.lon", "b.lat", "b.lon")} AS step_m
    FROM ordered_fixes b LEFT JOIN ordered_fixes a
      ON a.driver_id = b.driver_id AND a.fix_no + 1 = b.fix_no AND b.pinged_at <= a.pinged_at + INTERVAL 30 MINUTE""",
)

STREAM_ZONE_VISITS = statement(
    """
    SELECT zone_id, first_ping_id, s.driver_id, entered_at, last_seen_at, n.pinged_at AS left_at, fix_count
    FROM stays s LEFT JOIN ordered_fixes n
      ON n.driver_id = s.driver_id AND n.fix_no = last_no + 1 AND n.pinged_at <= last_seen_at + INTERVAL 30 MINUTE""",
    held=match_points_to_zones("ordered_fixes"),
    marked="""
    SELECT *, (lag(fix_no) OVER w = fix_no - 1 AND pinged_at <= lag(pinged_at) OVER w + INTERVAL 30 MINUTE) IS NOT TRUE
              AS enters
    FROM ordered_fixes JOIN held USING (lat, lon) WINDOW w AS (PARTITION BY driver_id, zone_id ORDER BY fix_no)""",
    stays="""
    SELECT zone_id, driver_id, arg_min(ping_id, fix_no) AS first_ping_id, min(pinged_at) AS entered_at,
           max(pinged_at) AS last_seen_at, max(fix_no) AS last_no, count(*) AS fix_count
    FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY driver_id, zone_id ORDER BY fix_no) AS stay_no FROM marked)
    GROUP BY zone_id, driver_id, stay_no""",
)
