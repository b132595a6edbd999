"""Reference SQL for the queries of :mod:`kerbside.queries.reports`."""

from kerbside.queries.shared_sql import (
    GRID_CELL,
    count_on_day,
    distinct_days,
    divide_half_up,
    haversine,
    label,
    leg_distance,
    statement,
)

_FLEET_DAYS = distinct_days("bronze_drivers", "route_plans")

LATEST_KPI_OVERVIEW = statement(f"""
    SELECT *, {label("avg_route_km", 1)} AS avg_route_label, {label("total_km_driven", 0)} AS total_km_label,
           {label("avg_orders_per_driver", 1)} AS orders_per_driver_label
    FROM day_kpis ORDER BY run_date DESC LIMIT 1""")

DRIVER_ROUTE_REPORT = statement(f"""
    SELECT run_date, driver_id, home_district, capacity_kg, total_distance_m / 1000 AS route_km,
           coalesce(stop_count, 0) AS total_stops, {label("coalesce(route_km, 0)", 1)} AS route_km_label,
           row_number() OVER (PARTITION BY run_date ORDER BY total_distance_m DESC NULLS LAST, driver_id) AS day_rank
    FROM (SELECT *, unnest((SELECT list(run_date) FROM {_FLEET_DAYS})) AS run_date FROM final_fleet)
    LEFT JOIN current_plans USING (run_date, driver_id)""")

FLEET_UTILIZATION = statement(
    f"""
    SELECT *, total_fleet - active_drivers AS idle_drivers
    FROM (SELECT run_date, (SELECT count(*) FROM final_fleet) AS total_fleet,
                 {count_on_day("on_route")} AS active_drivers
          FROM {_FLEET_DAYS} d)""",
    on_route="FROM current_plans SEMI JOIN final_fleet USING (driver_id) WHERE total_distance_m IS NOT NULL",
)

DISTRICT_VOLUME = statement("""
    SELECT run_date, district, count(*) AS total_orders,
           row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, district NULLS LAST) AS day_rank
    FROM loaded_orders GROUP BY run_date, district""")

ROUTE_MAP_STOPS = statement(
    f"""
    SELECT run_date, driver_id, stop_no::INT AS stop_no, s.order_id, s.lat, s.lon,
           'Stop ' || stop_no || ' — Order ' || left(s.order_id, 8) AS stop_label,
           'Driver: ' || driver_id || ' | ' || {label("total_distance_m / 1000", 1)} || ' km' AS route_label
    FROM (SELECT *, generate_subscripts(stops, 1) AS stop_no, unnest(stops) AS s FROM current_plans)"""
)

PLAN_TOTALS = statement(
    f"""
    SELECT run_date, count(*) AS route_count, sum(leg_no - 1)::BIGINT AS stop_count,
           {divide_half_up("sum(running_m)", "1000", 1)} AS total_km, max(running_m) AS longest_m,
           (sum(running_m) + 100 * max(running_m))::BIGINT AS balanced_cost
    FROM plan_legs SEMI JOIN current_plans USING (plan_id) WHERE is_return GROUP BY run_date"""
)

DELIVERY_PUNCTUALITY = statement("""
    SELECT run_date, priority, count(*) AS order_count, count(p.order_id) AS planned, count(at_min) AS delivered,
           count(*) FILTER (at_min <= end_min AND at_min < start_min) AS early,
           count(*) FILTER (at_min BETWEEN start_min AND end_min) AS on_time,
           count(*) FILTER (at_min > end_min) AS late,
           avg(at_min - end_min) FILTER (at_min > end_min) AS avg_late_min
    FROM order_terms
    LEFT JOIN planned_stops p USING (run_date, order_id)
    LEFT JOIN (SELECT run_date, order_id, epoch(min(scanned_at) - run_date::TIMESTAMP) / 60 AS at_min
               FROM delivery_scans WHERE outcome = 'delivered' GROUP BY run_date, order_id) USING (run_date, order_id)
    GROUP BY run_date, priority""")

PLAN_ADHERENCE = statement(
    """
    SELECT run_date, driver_id, count(*) AS planned, count(*) FILTER (visitor = driver_id) AS visited,
           count(*) FILTER (visitor <> driver_id) AS handed_over, count(*) FILTER (visitor IS NULL) AS skipped,
           count(*) FILTER (visitor = driver_id AND overtakes) AS brought_forward
    FROM (SELECT *, EXISTS (FROM seen e
                            WHERE e.plan_id = s.plan_id AND e.visitor = e.driver_id AND e.place < s.place
                              AND (e.scanned_at, e.scan_id) > (s.scanned_at, s.scan_id)) AS overtakes
          FROM seen s)
    GROUP BY run_date, driver_id""",
    seen="""
        FROM (SELECT plan_id, run_date, driver_id, s.order_id, min(place) AS place
              FROM (SELECT *, generate_subscripts(stops, 1) AS place, unnest(stops) AS s FROM current_plans)
              WHERE s.order_id IS NOT NULL GROUP BY ALL)
        LEFT JOIN (SELECT run_date, order_id, driver_id AS visitor, scanned_at, scan_id FROM delivery_scans
                   QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY scanned_at, scan_id) = 1)
        USING (run_date, order_id)""",
)


def _adjacent_fix(sort_direction: str, comparison_op: str) -> str:
    """Return SQL for the GPS fix immediately before or after each visit, within ten minutes."""
    return f"""
        SELECT run_date, order_id, {leg_distance("v.lat", "v.lon", "f.lat", "f.lon")} AS metres,
               metres <= 200 + abs(epoch(pinged_at - scanned_at)) / 60 * 130 * 1000 / 60 AS in_reach
        FROM first_visits v JOIN ordered_fixes f USING (driver_id)
        WHERE pinged_at {comparison_op} scanned_at AND abs(epoch(pinged_at - scanned_at)) <= 600
        QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY fix_no {sort_direction}) = 1"""


DELIVERY_POSITION_AUDIT = statement(f"""
    SELECT run_date, order_id, driver_id, scanned_at, b.metres AS before_m, a.metres AS after_m,
           CASE WHEN b.metres IS NULL AND a.metres IS NULL THEN 'untracked'
                WHEN b.in_reach OR a.in_reach THEN 'plausible' ELSE 'implausible' END AS verdict
    FROM first_visits
    LEFT JOIN ({_adjacent_fix("DESC", "<=")}) b USING (run_date, order_id)
    LEFT JOIN ({_adjacent_fix("ASC", ">")}) a USING (run_date, order_id)""")

DRIVER_VEHICLE_HISTORY = statement("""
    SELECT driver_id, min(run_date) AS valid_from, valid_until, capacity_kg, district
    FROM (SELECT *, (SELECT min(run_date) FROM clean_drivers later
                     WHERE later.driver_id = r.driver_id AND later.run_date > r.run_date
                       AND (later.capacity_kg IS DISTINCT FROM r.capacity_kg
                            OR later.district IS DISTINCT FROM r.district)) AS valid_until
          FROM clean_drivers r)
    GROUP BY driver_id, valid_until, capacity_kg, district""")

TRAFFIC_SPEED_GRID = statement(f"""
    SELECT {GRID_CELL} AS grid_cell, hour(pinged_at)::INT AS hour_of_day, count(*) AS move_count,
           count(DISTINCT driver_id) AS driver_count, sum(metres) / sum(seconds) * 3.6e0 AS speed_kmh
    FROM (SELECT a.*, {haversine("a.lat", "a.lon", "b.lat", "b.lon")} AS metres,
                 epoch(b.pinged_at - a.pinged_at) AS seconds
          FROM ordered_fixes a JOIN ordered_fixes b ON a.driver_id = b.driver_id AND a.fix_no + 1 = b.fix_no)
    WHERE seconds > 0 AND seconds <= 600 AND metres / seconds * 3.6e0 BETWEEN 3 AND 130
    GROUP BY ALL""")
