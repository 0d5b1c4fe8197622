"""DuckDB SQL stating what some queries return, over the input tables
registered as views under their names. Each statement lives beside its
query's code; this module only collects them by query name."""

from __future__ import annotations

from galphot.operators.axes import GRID_AXIS_CENTRES_SQL, GRID_NODES_SQL
from galphot.operators.bands import SELECT_BANDS_SQL, VALIDATE_BAND_CONFIG_SQL
from galphot.operators.catalog import (
    CATALOG_DUPLICATE_REPORT_SQL, LATE_DELIVERY_REPORT_SQL, MERGE_CATALOG_DELIVERIES_SQL,
    PIXEL_CATALOG_SUMMARY_SQL, VALIDATE_CATALOG_SQL,
)
from galphot.operators.fluxes import FLUX_SCALE_SQL
from galphot.operators.lines import LINE_WIDTHS_SQL
from galphot.sources.curves import (
    CURVE_LIBRARY_SUMMARY_SQL, READ_CURVE_SQL, READ_NAMED_LIBRARY_SQL, READ_NUMBERED_LIBRARY_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "catalog_duplicate_report": CATALOG_DUPLICATE_REPORT_SQL,
    "late_delivery_report": LATE_DELIVERY_REPORT_SQL,
    "pixel_catalog_summary": PIXEL_CATALOG_SUMMARY_SQL,
    "flux_scale": FLUX_SCALE_SQL,
    "read_curve": READ_CURVE_SQL,
    "read_named_library": READ_NAMED_LIBRARY_SQL,
    "read_numbered_library": READ_NUMBERED_LIBRARY_SQL,
    "curve_library_summary": CURVE_LIBRARY_SUMMARY_SQL,
    "validate_band_config": VALIDATE_BAND_CONFIG_SQL,
    "select_bands": SELECT_BANDS_SQL,
    "grid_axis_centres": GRID_AXIS_CENTRES_SQL,
    "grid_nodes": GRID_NODES_SQL,
    "line_widths": LINE_WIDTHS_SQL,
}
