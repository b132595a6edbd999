"""Reference SQL for the queries in :mod:`kerbside.queries.spatial`."""

from kerbside.queries.shared_sql import (
    CENTER,
    GRID_CELL,
    distinct_days,
    geodesic,
    haversine,
    length,
    projected,
    statement,
    distance_to_segment,
    utm,
    match_points_to_zones,
)

_ROUTE_SEGMENTS = f"""
    SELECT run_date, driver_id, plan_id, stop_count, unnest(xy[:-2]) AS a, unnest(xy[2:]) AS b
    FROM (SELECT *, {projected("kept")} AS xy FROM current_plans WHERE len(kept) >= 2)"""

_ORDER_DRIVER_COORDS = "o.lat", "o.lon", "d.lat", "d.lon"

ORDERS_NEAR_CENTER = statement(f"""
    SELECT order_id, district, metres / 1000 AS km_from_center
    FROM (SELECT *, {geodesic("lat", "lon", *CENTER)} AS metres FROM loaded_orders)
    WHERE metres <= 5000 ORDER BY metres, order_id""")

NEAREST_AVAILABLE_DRIVERS = statement(
    f"""
    SELECT o.run_date, o.order_id, driver_rank::INT AS driver_rank, d.driver_id,
           {geodesic(*_ORDER_DRIVER_COORDS)} / 1000 AS distance_km
    FROM (SELECT o, d, row_number() OVER (PARTITION BY run_date, order_id
                                          ORDER BY {haversine(*_ORDER_DRIVER_COORDS)}, driver_id) AS driver_rank
          FROM clean_orders o JOIN available_reports d USING (run_date) QUALIFY driver_rank <= 5)"""
)

NEAREST_DEPOT_ASSIGNMENT = statement(f"""
    SELECT run_date, order_id, best.depot_id, floor(best.metres)::BIGINT AS distance_m,
           2 * distance_m <= 50000 AS in_reach
    FROM (SELECT *, (SELECT min({{metres: {haversine(*_ORDER_DRIVER_COORDS)}, depot_id: depot_id}}) FROM depots d) AS best
          FROM clean_orders o)""")

ZONE_IMPORT = statement(f"""
    SELECT zone_id, zone_name, ring IS NOT NULL AS valid, ring,
           abs(list_sum([(xy[i].x - xy[1].x) * (xy[i + 1].y - xy[1].y) - (xy[i + 1].x - xy[1].x) * (xy[i].y - xy[1].y)
                         FOR i IN range(1, len(xy))])) / 2 AS area_m2,
           CASE WHEN valid THEN {length("xy")} END AS perimeter_m
    FROM (SELECT *, {projected("ring")} AS xy FROM zone_rings)""")

ORDER_ZONE_ASSIGNMENT = statement(
    """
    SELECT run_date, order_id, zone_id, coalesce(relation, 'none') AS relation
    FROM clean_orders LEFT JOIN held USING (lat, lon)""",
    held=match_points_to_zones("clean_orders"),
)

ZONE_DAILY_DEMAND = statement(
    f"""
    SELECT run_date, zone_id, count(*) FILTER (is_order) AS order_count,
           count(*) FILTER (priority = 'high') AS high_priority_orders,
           count(*) FILTER (NOT is_order) AS available_drivers,
           order_count / nullif(available_drivers, 0) AS orders_per_driver
    FROM (SELECT zone_id, unnest((SELECT list(run_date) FROM {distinct_days("bronze_orders", "bronze_drivers")})) AS run_date
          FROM zone_rings WHERE ring IS NOT NULL)
    LEFT JOIN (FROM placed JOIN held USING (lat, lon)) USING (run_date, zone_id)
    GROUP BY run_date, zone_id""",
    placed="""
    SELECT run_date, lat, lon, priority, true AS is_order FROM clean_orders
    UNION ALL SELECT run_date, lat, lon, NULL, false FROM available_reports""",
    held=match_points_to_zones("placed"),
)

ROUTES_NEAR_POINT = statement(
    f"""
    SELECT run_date, driver_id, plan_id, CASE WHEN min(metres) < 0.001 THEN 0 ELSE min(metres) END AS distance_m
    FROM (SELECT *, {utm("30.06e0", "31.24e0")} AS probe, {distance_to_segment("(probe)")} AS metres FROM route_segments)
    GROUP BY run_date, driver_id, plan_id HAVING min(metres) <= 2000""",
    route_segments=_ROUTE_SEGMENTS,
)

ROUTES_NEAR_HOTSPOTS = statement(
    """
    SELECT h.run_date, h.district, order_count, count(plan_id) AS near_routes,
           coalesce(sum(stop_count), 0)::BIGINT AS near_stops
    FROM day_hotspots h LEFT JOIN passing_by n ON h.run_date = n.run_date AND h.district IS NOT DISTINCT FROM n.district
    GROUP BY ALL""",
    route_segments=_ROUTE_SEGMENTS,
    passing_by=f"""
    SELECT DISTINCT run_date, district, plan_id, stop_count
    FROM day_hotspots JOIN route_segments USING (run_date) WHERE {distance_to_segment("center")} <= 2000""",
)

HOTSPOT_COVERAGE = statement(f"""
    SELECT run_date, district, order_count, count(*) FILTER (covered AND is_own) AS own_covered,
           count(*) FILTER (covered AND NOT is_own) AS other_covered, own_covered / order_count AS covered_share
    FROM (SELECT h.*, h.district IS NOT DISTINCT FROM o.district AS is_own,
                 CASE WHEN abs(p.x - center.x) <= 1000 AND abs(p.y - center.y) <= 1000 THEN
                 list_max([(p.x - center.x) * cos((i + 0.5) * pi() / 16) + (p.y - center.y) * sin((i + 0.5) * pi() / 16)
                           FOR i IN range(32)]) <= 1000 * cos(pi() / 32) END AS covered
          FROM day_hotspots h JOIN (SELECT *, {utm("lat", "lon")} AS p FROM clean_orders) o USING (run_date))
    GROUP BY run_date, district, order_count""")

DISTRICT_POINT_SETS = statement("""
    SELECT run_date, district, points, len(points) AS point_count, order_count,
           list_avg([p.lat FOR p IN points]) AS union_lat, list_avg([p.lon FOR p IN points]) AS union_lon,
           collect_lat, collect_lon
    FROM (SELECT run_date, district, list_sort(list(DISTINCT {lon: lon, lat: lat})) AS points, count(*) AS order_count,
                 avg(lat) AS collect_lat, avg(lon) AS collect_lon
          FROM clean_orders GROUP BY run_date, district)""")

DENSITY_GRID = statement("""
    SELECT run_date, lat_index, lon_index, lat_index * 0.005e0 AS cell_lat, lon_index * 0.005e0 AS cell_lon,
           delivery_count,
           row_number() OVER (PARTITION BY run_date ORDER BY delivery_count DESC, lat_index, lon_index) AS day_rank
    FROM density_cells""")

HEAT_SURFACE = statement(
    """
    SELECT *, intensity / max(intensity) OVER (PARTITION BY run_date) AS relative_intensity
    FROM (SELECT run_date, (lat_index + n // 5 - 2)::INT AS lat_index, (lon_index + n % 5 - 2)::INT AS lon_index,
                 sum(delivery_count * [1, 4, 6, 4, 1][n // 5 + 1] * [1, 4, 6, 4, 1][n % 5 + 1]) / 256 AS intensity
          FROM (SELECT *, unnest(range(25)) AS n FROM density_cells) GROUP BY 1, 2, 3)"""
)

GRID_SUPPLY_DEMAND = statement(f"""
    SELECT *, greatest(demand - capacity, 0) AS shortfall
    FROM (SELECT run_date, {GRID_CELL} AS grid_cell, count(demand) AS order_count, count(capacity) AS vehicle_count,
                 coalesce(sum(demand), 0)::BIGINT AS demand, coalesce(sum(capacity), 0)::BIGINT AS capacity
          FROM (SELECT run_date, lat, lon, demand, NULL AS capacity FROM order_terms
                UNION ALL SELECT run_date, lat, lon, NULL, floor(capacity_kg * 10) FROM available_reports
                WHERE capacity_kg > 0 AND NOT isnan(capacity_kg))
          GROUP BY 1, 2)""")
