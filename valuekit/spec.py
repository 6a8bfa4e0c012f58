"""Column names and constants of the assessment data, gathered in one frozen dataclass.

Operators name no housing column themselves; jobs pass a spec. ``DEFAULT_SPEC`` carries the column
names and settings of the assessment roll: defaults, fence width, split seed and model settings.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AssessmentSpec:
    # Monetary columns: filled with 0.0 and fenced by the interquartile rule.
    value_cols: tuple[str, ...] = (
        "assessed_value",
        "re_assessed_value",
        "nr_assessed_value",
        "fl_assessed_value",
    )
    # Lot areas: filled with 0.0 and carried through.
    area_cols: tuple[str, ...] = ("land_size_sm", "land_size_sf", "land_size_ac")
    # Text categories: nulls become the unknown marker.
    category_cols: tuple[str, ...] = ("property_type", "comm_name", "land_use_designation")
    unknown: str = "Unknown"
    key_col: str = "roll_number"
    roll_year_col: str = "roll_year"
    year_col: str = "year_of_construction"
    age_col: str = "property_age"
    group_col: str = "comm_name"
    group_mean_col: str = "avg_comm_value"
    value_col: str = "assessed_value"
    area_col: str = "land_size_sf"
    ratio_col: str = "price_per_sqft"
    # Columns removed by cleaning: the lot outline and the community code.
    drop_cols: tuple[str, ...] = ("multipolygon", "comm_code")
    as_of_year: int = 2024
    ratio_offset: float = 1.0
    fence_k: float = 1.5
    # Quartile rank error of the cleaning fences; 0 means exact.
    fence_relative_error: float = 0.0
    # Whether a column whose quartiles are equal, such as a mostly empty one, removes every other value.
    fence_flat_columns: bool = True
    # Whether the feature stage gives properties of unknown year the age 0 instead of the full calendar year.
    guard_feature_age: bool = False
    label: str = "re_assessed_value"
    features: tuple[str, ...] = (
        "assessed_value",
        "land_size_sf",
        "property_age",
        "price_per_sqft",
        "avg_comm_value",
    )
    # Columns a feature stage needs before it can run.
    feature_inputs: tuple[str, ...] = ("assessed_value", "land_size_sf", "year_of_construction", "comm_name")
    split_seed: int = 42
    train_percent: int = 80
    folds: int = 5
    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    max_iter: int = 100
    # Convergence tolerance of the linear solver; tight, so fits land on the objective's minimiser.
    tol: float = 1e-10

    @property
    def fill_defaults(self) -> dict[str, object]:
        """Null replacements of the cleaning stage."""
        out: dict[str, object] = {c: 0.0 for c in (*self.value_cols, *self.area_cols)}
        out[self.year_col] = 0.0
        out.update({c: self.unknown for c in self.category_cols})
        return out


DEFAULT_SPEC = AssessmentSpec()

# The raw assessment columns in table order.
RAW_COLUMNS = (
    "roll_number",
    "roll_year",
    "address",
    "assessed_value",
    "re_assessed_value",
    "nr_assessed_value",
    "fl_assessed_value",
    "comm_code",
    "comm_name",
    "year_of_construction",
    "land_use_designation",
    "property_type",
    "land_size_sm",
    "land_size_sf",
    "land_size_ac",
    "multipolygon",
)

# The assessment keys of the JSON feed and of the CSV export, in the order those sources list them.
FEED_COLUMNS = ("roll_year", "roll_number") + tuple(c for c in RAW_COLUMNS if c not in ("roll_year", "roll_number"))

# Types of the raw columns, as a CSV reader infers them.
RAW_TYPES = {
    "roll_number": "bigint",
    "roll_year": "int",
    "address": "string",
    "assessed_value": "double",
    "re_assessed_value": "double",
    "nr_assessed_value": "double",
    "fl_assessed_value": "double",
    "comm_code": "string",
    "comm_name": "string",
    "year_of_construction": "double",
    "land_use_designation": "string",
    "property_type": "string",
    "land_size_sm": "double",
    "land_size_sf": "double",
    "land_size_ac": "double",
    "multipolygon": "string",
}

# Numeric columns profiled by the exploration job, in table order.
PROFILE_COLUMNS = (
    "roll_year",
    "assessed_value",
    "re_assessed_value",
    "nr_assessed_value",
    "fl_assessed_value",
    "year_of_construction",
    "land_size_sm",
    "land_size_sf",
    "land_size_ac",
    "property_age",
    "price_per_sqft",
    "avg_comm_value",
)
