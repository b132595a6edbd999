"""DuckDB SQL expressions and CTEs shared by the reference queries.

The reference SQL favours readability over performance: it uses brute-force comparisons where the
Spark queries use grid indexes, and sorts entire groups where the Spark queries split them.
"""

import re

CENTER = "30.0444e0", "31.2357e0"
IN_AREA = "(lat BETWEEN 29.5e0 AND 30.5e0 AND lon BETWEEN 31.0e0 AND 31.8e0)"
GRID_CELL = (
    "(floor(lat * 10 + 0.5e0)::BIGINT || '_' || floor(lon * 10 + 0.5e0)::BIGINT)"
)
DRIVABLE = (
    "regexp_matches(road_type, 'motorway|trunk|primary|secondary|residential|service')"
)


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance in metres."""
    return (
        f"(2 * 6371000 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


def leg_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance, truncated to whole metres."""
    return f"floor({haversine(lat1, lon1, lat2, lon2)})::BIGINT"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``."""
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def geodesic(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for Bowring's (1981) short-line geodesic distance, with constants evaluated at the mean latitude."""
    second_ecc_sq = "0.006739496742276434e0"
    mean_lat = f"radians({lat1} + {lat2}) / 2"
    half_dlat = f"radians({lat2} - {lat1}) / 2"
    scales = f"{{a: sqrt(1 + {second_ecc_sq} * pow(cos({mean_lat}), 4)), b: sqrt(1 + {second_ecc_sq} * pow(cos({mean_lat}), 2))}}"

    def to_spherical_lat(offset: str) -> str:
        correction = f"3 * {second_ecc_sq} / (4 * k.b * k.b) * {offset} * sin(2 * {mean_lat} + 2 * {offset} / 3)"
        return f"(atan(tan({mean_lat}) / k.b) + {offset} / k.b * (1 + {correction}))"

    phi1 = to_spherical_lat(f"(-{half_dlat})")
    phi2 = to_spherical_lat(half_dlat)
    central_angle = (
        f"2 * asin(sqrt(pow(sin(({phi2} - {phi1}) / 2), 2)"
        f" + cos({phi1}) * cos({phi2}) * pow(sin(k.a * radians({lon2} - {lon1}) / 2), 2)))"
    )
    return let(
        "k",
        scales,
        f"6378137 * sqrt(1 + {second_ecc_sq}) / (k.b * k.b) * {central_angle}",
    )


def utm(lat: str, lon: str) -> str:
    """Return SQL that projects a point to ``{x, y}`` in UTM zone 36N, using Karney's (2011) WGS84 coefficients."""
    ecc = "0.08181919084262149e0"
    radius = "0.9996e0 * 6367449.145823415e0"
    coeffs = (
        "8.377318206244698e-4",
        "7.608527773572307e-7",
        "1.197645503329453e-9",
        "2.429170607201359e-12",
    )
    dlon = f"radians({lon} - 33)"
    tan_conformal_lat = (
        f"sinh(asinh(tan(radians({lat}))) - {ecc} * atanh({ecc} * sin(radians({lat}))))"
    )
    eta = (
        f"asinh(sin({dlon}) / sqrt(pow({tan_conformal_lat}, 2) + pow(cos({dlon}), 2)))"
    )
    angles = f"{{xi: atan2({tan_conformal_lat}, cos({dlon})), eta: {eta}}}"
    easting_series = " + ".join(
        f"{coeff} * cos({2 * n} * u.xi) * sinh({2 * n} * u.eta)"
        for n, coeff in enumerate(coeffs, 1)
    )
    northing_series = " + ".join(
        f"{coeff} * sin({2 * n} * u.xi) * cosh({2 * n} * u.eta)"
        for n, coeff in enumerate(coeffs, 1)
    )
    return let(
        "u",
        angles,
        f"{{x: 500000 + {radius} * (u.eta + {easting_series}), y: {radius} * (u.xi + {northing_series})}}",
    )


def planar_distance(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between two projected points."""
    return f"sqrt(pow(({a}).x - ({b}).x, 2) + pow(({a}).y - ({b}).y, 2))"


def distance_to_segment(p: str) -> str:
    """Return SQL for the distance from a projected point to the segment with endpoint columns ``a`` and ``b``."""
    dot = f"({p}.x - a.x) * (b.x - a.x) + ({p}.y - a.y) * (b.y - a.y)"
    fraction = f"CASE WHEN a = b THEN 0 ELSE least(1, greatest(0, ({dot}) / (pow(b.x - a.x, 2) + pow(b.y - a.y, 2)))) END"
    return f"sqrt(pow({p}.x - a.x - {fraction} * (b.x - a.x), 2) + pow({p}.y - a.y - {fraction} * (b.y - a.y), 2))"


def projected(positions: str) -> str:
    """Return SQL that projects a list of positions to UTM coordinates in metres."""
    return f"list_transform({positions}, lambda v: {utm('v.lat', 'v.lon')})"


def length(points: str) -> str:
    """Return SQL for the length of a polyline of projected points."""
    return f"coalesce(list_sum([{planar_distance(f'{points}[i]', f'{points}[i + 1]')} FOR i IN range(1, len({points}))]), 0)"


def filter_valid_positions(positions: str) -> str:
    """Return SQL that filters out list elements with null or NaN coordinates."""
    return f"coalesce(list_filter({positions}, lambda s: NOT isnan(s.lat) AND NOT isnan(s.lon)), [])"


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the exact quotient of two integers, rounded half up to ``scale`` decimal places, as a double."""
    return f"((2 * ({numerator}) * {10**scale} + ({denominator})) // (2 * nullif({denominator}, 0)) / {10**scale}e0)"


def label(value: str, scale: int) -> str:
    """Return SQL that formats a number as a string with ``scale`` decimal places."""
    return f"round(({value})::DECIMAL(30, 3), {scale})::VARCHAR"


def parse_clock_minutes(text: str) -> str:
    """Return SQL that parses an ``HH:MM`` string to minutes since midnight, or null if invalid."""
    hour, minute = (
        f"try_cast(split_part({text}, ':', {part}) AS INT)" for part in (1, 2)
    )
    is_valid = f"regexp_full_match({text}, '[0-9]{{1,2}}:[0-9]{{1,2}}') AND {hour} < 24 AND {minute} < 60"
    return f"CASE WHEN {is_valid} THEN {hour} * 60 + {minute} END"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{datetime_pattern}') THEN try_cast({text} AS TIMESTAMP)"
        rf" WHEN regexp_full_match({text}, '{datetime_pattern}(Z|[+-]\d\d(:?\d\d)?)')"
        f" THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) END"
    )


def snap_to_grid(degrees: str) -> str:
    """Return SQL for the index of the nearest density grid node, rounding half to even."""
    grid_coord = f"({degrees} / 0.005e0)"
    return f"(CASE WHEN {grid_coord} - floor({grid_coord}) = 0.5 THEN 2 * round({grid_coord} / 2) ELSE round({grid_coord}) END)::INT"


def failed_rules(**rules: str) -> str:
    """Return SQL for the sorted names of the rules that evaluate to false or null."""
    case_exprs = ", ".join(
        f"CASE WHEN ({rules[name]}) IS NOT TRUE THEN '{name}' END"
        for name in sorted(rules)
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


def match_points_to_zones(points_table: str) -> str:
    """Return SQL that spatially joins a table's distinct positions to zones as ``lat, lon, zone_id, relation``."""
    return f"""
        SELECT lat, lon, zone_id,
               CASE WHEN bool_or((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
                                 AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) THEN 'edge'
                    WHEN count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
                         AND lon - a.lon < (b.lon - a.lon) * (lat - a.lat) / (b.lat - a.lat)) % 2 = 1 THEN 'inside'
               END AS relation
        FROM (SELECT DISTINCT lat, lon FROM {points_table})
        JOIN (SELECT zone_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM zone_rings WHERE ring IS NOT NULL)
          ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
        GROUP BY lat, lon, zone_id HAVING relation IS NOT NULL"""


def count_on_day(table: str) -> str:
    """Return a correlated subquery that counts a table's rows for ``d.run_date``."""
    return f"(SELECT count(*) FROM {table} t WHERE t.run_date = d.run_date)"


def distinct_days(*tables: str) -> str:
    """Return a subquery for the distinct run dates across the tables."""
    return (
        "("
        + " UNION ".join(f"SELECT DISTINCT run_date FROM {table}" for table in tables)
        + ")"
    )


def date_spine(*tables: str) -> str:
    """Return a subquery for every date from the earliest to the latest run date across the tables."""
    date_series = "generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)"
    return f"(SELECT unnest({date_series})::DATE AS run_date FROM {distinct_days(*tables)})"


_ORDER_VIOLATIONS = failed_rules(
    order_id="order_id IS NOT NULL",
    lat="lat BETWEEN 29.5e0 AND 30.5e0",
    lon="lon BETWEEN 31.0e0 AND 31.8e0",
    district="district IS NOT NULL",
    priority="priority IN ('high', 'medium', 'low')",
    weight_kg="weight_kg > 0 AND weight_kg <= 100",
    created_at=f"{parse_timestamp('created_at')} IS NOT NULL",
    delivery_window_start=f"{parse_clock_minutes('delivery_window_start')} IS NOT NULL",
    delivery_window_end=f"{parse_clock_minutes('delivery_window_end')} IS NOT NULL",
)

# Shared CTEs in dependency order: each may reference those defined before it.
SUBQUERIES = {
    "checked_orders": f"SELECT *, {_ORDER_VIOLATIONS} AS violations FROM bronze_orders",
    "usable_orders": f"""
        SELECT * REPLACE ({parse_timestamp("created_at")} AS created_at)
        FROM bronze_orders WHERE order_id IS NOT NULL AND {IN_AREA}""",
    "clean_orders": """
        SELECT run_date, order_id, lat, lon, district, priority, weight_kg, created_at,
               delivery_window_start, delivery_window_end
        FROM usable_orders
        QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY created_at, lat, lon, district,
                                   priority, weight_kg, delivery_window_start, delivery_window_end) = 1""",
    "loaded_orders": "FROM clean_orders QUALIFY run_date = min(run_date) OVER (PARTITION BY order_id)",
    "drop_rates": f"""
        SELECT run_date, {divide_half_up("100 * (raw - clean)", "raw", 2)} AS drop_rate
        FROM (SELECT run_date, {count_on_day("bronze_orders")} AS raw, {count_on_day("clean_orders")} AS clean
              FROM {distinct_days("bronze_orders")} d)""",
    "order_terms": f"""
        SELECT *,
               floor(CASE WHEN isfinite(weight_kg) AND weight_kg >= 0 THEN weight_kg ELSE 5 END * 10)::BIGINT AS demand,
               coalesce({parse_clock_minutes("delivery_window_start")}, 540) AS start_min,
               coalesce({parse_clock_minutes("delivery_window_end")}, 1260) AS end_min
        FROM clean_orders""",
    "day_hotspots": f"""
        SELECT *, {utm("centroid_lat", "centroid_lon")} AS center
        FROM (SELECT run_date, district, sum(n)::BIGINT AS order_count, avg(lat) AS centroid_lat,
                     avg(lon) AS centroid_lon
              FROM (SELECT run_date, district, lat, lon, count(*) AS n FROM clean_orders GROUP BY ALL) GROUP BY ALL)""",
    "density_cells": f"""
        SELECT run_date, {snap_to_grid("lat")} AS lat_index, {snap_to_grid("lon")} AS lon_index, count(*) AS delivery_count
        FROM loaded_orders GROUP BY ALL""",
    "day_volumes": f"""
        SELECT *, road_elements > 500 AS roads_passed, order_rows > 0 AND order_rows = expected_orders AS orders_passed,
               roads_passed AND orders_passed AS passed
        FROM (SELECT run_date,
                     (SELECT coalesce(sum(len(elements)), 0)::BIGINT FROM bronze_roads t
                      WHERE t.run_date = d.run_date) AS road_elements,
                     {count_on_day("bronze_orders")} AS order_rows,
                     (SELECT coalesce(sum(record_count), 0)::BIGINT FROM (SELECT DISTINCT * FROM order_manifests) t
                      WHERE t.run_date = d.run_date) AS expected_orders
              FROM {date_spine("bronze_orders", "bronze_roads", "order_manifests")} d)""",
    "day_statuses": """
        SELECT run_date, CASE WHEN NOT passed THEN 'volume_failed' WHEN drop_rate > 5 THEN 'drop_rate_failed'
                              ELSE 'ok' END AS status
        FROM day_volumes LEFT JOIN drop_rates USING (run_date)""",
    "gated_first_days": """
        SELECT min(run_date) AS run_date FROM clean_orders JOIN day_statuses USING (run_date)
        WHERE status = 'ok' GROUP BY order_id""",
    "clean_drivers": f"""
        SELECT * REPLACE (coalesce(status, 'available') AS status)
        FROM (FROM bronze_drivers WHERE driver_id IS NOT NULL AND {IN_AREA}
              QUALIFY row_number() OVER (PARTITION BY run_date, driver_id
                                         ORDER BY lat, lon, capacity_kg, status, district) = 1)""",
    "available_reports": "FROM clean_drivers WHERE status = 'available'",
    "final_fleet": r"""
        SELECT driver_id,
               coalesce(r.newest.lat, try_cast(regexp_extract(location, '^POINT\((\S+) (\S+)\)$', 2) AS DOUBLE)) AS lat,
               coalesce(r.newest.lon, try_cast(regexp_extract(location, '^POINT\((\S+) (\S+)\)$', 1) AS DOUBLE)) AS lon,
               CASE WHEN location IS NULL THEN r.oldest.district ELSE home_district END AS home_district,
               CASE WHEN location IS NULL THEN r.oldest.capacity_kg ELSE capacity_kg::DOUBLE END AS capacity_kg,
               coalesce(r.newest.status, status) AS status,
               coalesce(r.newest.run_date::TIMESTAMP, last_updated_at) AS last_updated_at
        FROM stored_drivers
        FULL JOIN (SELECT driver_id, arg_min(c, run_date) AS oldest, arg_max(c, run_date) AS newest
                   FROM clean_drivers c GROUP BY driver_id) r USING (driver_id)""",
    "saved_plans": f"""
        SELECT * REPLACE (coalesce(stops, []) AS stops), coalesce(len(stops), 0)::INT AS stop_count,
               {filter_valid_positions("stops")} AS kept
        FROM route_plans""",
    "current_plans": """
        FROM saved_plans WHERE driver_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_date, driver_id ORDER BY saved_at DESC, plan_id DESC) = 1""",
    "planned_stops": """
        SELECT DISTINCT run_date, s.order_id FROM (SELECT run_date, unnest(stops) AS s FROM current_plans)""",
    "plan_nodes": f"""
        SELECT plan_id, run_date, driver_id, node::INT AS node, node > len(kept) AS is_return,
               kept[node].order_id AS order_id, coalesce(kept[node].lat, {CENTER[0]}) AS lat,
               coalesce(kept[node].lon, {CENTER[1]}) AS lon
        FROM (SELECT *, unnest(range(len(kept) + 2)) AS node FROM saved_plans WHERE len(kept) > 0)""",
    "plan_legs": f"""
        SELECT *, (sum(leg_m) OVER so_far)::BIGINT AS running_m, (sum(leg_min) OVER so_far)::BIGINT AS running_min
        FROM (SELECT b.plan_id, b.run_date, b.driver_id, b.node AS leg_no, b.order_id, b.is_return,
                     {leg_distance("a.lat", "a.lon", "b.lat", "b.lon")} AS leg_m, leg_m * 3 // 2000 + 5 AS leg_min
              FROM plan_nodes a JOIN plan_nodes b ON a.plan_id = b.plan_id AND a.node + 1 = b.node)
        WINDOW so_far AS (PARTITION BY plan_id ORDER BY leg_no)""",
    "day_kpis": f"""
        SELECT run_date, total_orders, coalesce(drivers, 0) AS active_drivers,
               {divide_half_up("metres", "1000 * measured", 2)} AS avg_route_km,
               {divide_half_up("metres", "1000", 2)} AS total_km_driven,
               {divide_half_up("total_orders", "drivers", 1)} AS avg_orders_per_driver
        FROM (SELECT run_date, count(*) AS total_orders FROM loaded_orders GROUP BY ALL)
        LEFT JOIN (SELECT run_date, count(*) AS drivers, count(total_distance_m) AS measured,
                          sum(total_distance_m) AS metres
                   FROM current_plans GROUP BY ALL) USING (run_date)""",
    "first_visits": """
        SELECT o.*, driver_id, scanned_at, scan_id
        FROM (FROM delivery_scans
              QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY scanned_at, scan_id) = 1)
        JOIN order_terms o USING (run_date, order_id)""",
    "ordered_fixes": f"""
        SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY pinged_at, ping_id) AS fix_no
        FROM (SELECT DISTINCT * FROM driver_pings WHERE {IN_AREA})""",
    "zone_rings": r"""
        SELECT zone_id, zone_name,
               CASE WHEN len(corners) >= 4 AND corners[1] = corners[-1]
                    THEN [{lon: c[1], lat: c[2]} FOR c IN corners] END AS ring
        FROM (SELECT *, CASE WHEN json_valid(boundary) THEN boundary END AS document,
                     CASE WHEN regexp_full_match(boundary, '(?i)\s*polygon\s*\(\s*\([^()]*\)\s*\)\s*')
                          THEN [string_split_regex(trim(c), '\s+')::DOUBLE[]
                                FOR c IN string_split(regexp_extract(boundary, '\(([^()]*)\)', 1), ',')]
                          WHEN (document ->> 'type') = 'Polygon' AND json_array_length(document, '$.coordinates') = 1
                          THEN (document -> '$.coordinates[0]')::DOUBLE[][] END AS corners
              FROM service_zones)""",
    "road_entries": """
        SELECT run_date, extract_id, place, e.id AS road_id, e.tags.highway AS road_type,
               e.tags.maxspeed AS maxspeed_raw,
               e.tags.name AS road_name, e.tags.oneway AS is_oneway, e.geometry AS geometry_nodes,
               CASE WHEN regexp_full_match(maxspeed_raw, '[0-9]+') THEN try_cast(maxspeed_raw AS INT)
                    WHEN contains(maxspeed_raw, 'mph')
                    THEN try_cast(floor(try_cast(regexp_extract(maxspeed_raw, '[0-9]+') AS INT) * 1.609e0) AS INT)
                    ELSE CASE road_type WHEN 'motorway' THEN 100 WHEN 'trunk' THEN 80 WHEN 'primary' THEN 60
                                        WHEN 'secondary' THEN 50 ELSE 30 END END AS speed_kmh
        FROM (SELECT run_date, extract_id, generate_subscripts(elements, 1) AS place, unnest(elements) AS e
              FROM bronze_roads)
        WHERE e.tags.highway IS NOT NULL""",
    "road_network": f"""
        SELECT *, {projected("vertices")} AS xy
        FROM (SELECT road_id, min(run_date) OVER (PARTITION BY road_id) AS first_seen, run_date AS last_seen, road_type,
                     is_oneway, speed_kmh, {filter_valid_positions("geometry_nodes")} AS vertices
              FROM road_entries WHERE road_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY road_id
                                         ORDER BY run_date DESC, extract_id DESC, place DESC) = 1)""",
}


def statement(query: str, **extra_ctes: str) -> str:
    """Prefix ``query`` with the CTEs from ``SUBQUERIES`` and ``extra_ctes`` it references, directly or transitively."""
    combined_sql, ctes = query, []
    for name, body in reversed((SUBQUERIES | extra_ctes).items()):
        if re.search(rf"\b{name}\b", combined_sql):
            combined_sql += " " + body
            ctes.insert(0, f"{name} AS ({body})")
    return "WITH " + ",\n".join(ctes) + "\n" + query if ctes else query
