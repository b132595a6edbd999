"""Geographic constants, limits and business rules, used as parameter defaults by operators."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Position:
    """A WGS84 position in degrees."""

    lat: float
    lon: float


@dataclass(frozen=True)
class BoundingBox:
    """An axis-aligned bounding box with inclusive bounds, in degrees or projected metres."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class TravelRules:
    """Travel speed, service time and maximum wait time before a stop."""

    speed_kmh: int = 40
    service_min: int = 5
    max_wait_min: int = 30


@dataclass(frozen=True)
class GateThresholds:
    """Thresholds for the daily data quality gates."""

    min_road_elements: int = 500
    max_drop_percent: float = 5.0
    max_null_position_percent: float = 1.0
    max_route_km: float = 200.0


# City geography: valid coordinate bounds, road filter bounds, main depot and metric projection.
SERVICE_AREA = BoundingBox(south=29.5, north=30.5, west=31.0, east=31.8)
ROAD_AREA = BoundingBox(south=29.9, north=30.2, west=31.1, east=31.5)
CITY_CENTER = Position(lat=30.0444, lon=31.2357)
UTM_ZONE = 36
UTM_SRID = 32600 + UTM_ZONE

# Allowed values for order priority and driver status.
PRIORITIES = ("high", "medium", "low")
DRIVER_STATUSES = ("available", "busy", "offline")
AVAILABLE = "available"

# Order limits, and planning defaults for missing or invalid order values.
MAX_WEIGHT_KG = 100
DEFAULT_WEIGHT_KG = 5
DEFAULT_WINDOW_START_MIN = 9 * 60
DEFAULT_WINDOW_END_MIN = 21 * 60

# Route planning. Loads are integer units of 100 g; balanced plans add a cost penalty for the longest route.
DAY_MINUTES = 24 * 60
LOAD_UNITS_PER_KG = 10
MAX_ROUTE_M = 50_000
ROUTE_SPAN_COST_WEIGHT = 100

TRAVEL_RULES = TravelRules()
QUALITY_THRESHOLDS = GateThresholds()
