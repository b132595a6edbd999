"""Datasets for the dashboard pages, read from the serving tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.days import Days, create_days_df
from kerbside.operators import reports
from kerbside.operators.routing.saved_plans import with_stops
from kerbside.operators.spatial import density
from kerbside.sources.serving_store import Release


@dataclass(frozen=True)
class Dashboard:
    """Reports for the given days. Reads only their partitions, from a single release to keep pages consistent."""

    release: Release
    days: Days

    def overview(self) -> DataFrame:
        """Return the KPIs for the latest selected day, with display labels."""
        return reports.latest_overview(self._read("daily_kpis"))

    def route_map(self) -> DataFrame:
        """Return one labelled marker per stop."""
        return reports.stop_markers(with_stops(self._read("routes")))

    def order_points(self) -> DataFrame:
        """Return the coordinates of each order."""
        return self._read("orders").select("order_id", "run_date", "lat", "lon")

    def heat_map(self) -> DataFrame:
        """Compute the smoothed order density."""
        return density.compute_heat_surface(self._read("orders"))

    def districts(self) -> DataFrame:
        """Rank districts by order count."""
        return reports.district_volume(self._read("orders"))

    def drivers(self) -> DataFrame:
        """Rank all drivers by route length."""
        return reports.driver_ranking(*self._fleet_routes_and_days())

    def fleet(self) -> DataFrame:
        """Return the fleet size and the number of drivers with a route."""
        return reports.fleet_utilization(*self._fleet_routes_and_days())

    def _read(self, table: str) -> DataFrame:
        return self.release.read(table, self.days)

    def _fleet_routes_and_days(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self.release.read("drivers"),
            self._read("routes"),
            create_days_df(self.release.root.spark, self.days),
        )


PAGES = {
    "overview": Dashboard.overview,
    "route-map": Dashboard.route_map,
    "order-points": Dashboard.order_points,
    "heat-map": Dashboard.heat_map,
    "districts": Dashboard.districts,
    "drivers": Dashboard.drivers,
    "fleet": Dashboard.fleet,
}
