"""Constants and tunable settings of the audit.

Values that must match the audit's published behaviour (unit factors,
defaults, thresholds, rule codes and the recommendation catalog) are stated
here once, in plain text, and every operator reads them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Required bill columns, in file order.
BILL_COLUMNS = ("billing_start", "billing_end", "utility_type", "usage", "usage_unit", "cost")

# Fields checked for parse failures, in message order.
VALUE_COLUMNS = ("billing_start", "billing_end", "usage", "cost")

# Unit conversion factors to the canonical unit of each utility.
CANONICAL_UNIT = {"electricity": "kwh", "gas": "therms"}
UNIT_FACTORS = {
    "electricity": {"wh": 0.001, "kwh": 1.0, "mwh": 1000.0},
    "gas": {"therm": 1.0, "therms": 1.0, "btu": 0.00001, "kbtu": 0.01, "mmbtu": 10.0,
            "ccf": 1.037, "mcf": 10.37},
}

# Building facts used when a field is null, empty or zero.
BUILDING_DEFAULTS = {
    "building_name": "North Office",
    "building_type": "Office",
    "address": "123 Main St",
    "floor_area_sqft": 25000.0,
    "year_built": 1998,
}

# Emission factors (mtCO2e per kWh and per therm) and LL97 penalty rate (USD per mtCO2e).
DEFAULT_ELECTRICITY_FACTOR = 0.000288962
DEFAULT_GAS_FACTOR = 0.005302
DEFAULT_PENALTY_RATE = 268.0

# Degree-day base temperature in °F.
DEGREE_DAY_BASE_F = 65.0

# Site energy conversion to kBtu.
KBTU_PER_KWH = 3.412
KBTU_PER_THERM = 100.0


@dataclass(frozen=True)
class BaselineSettings:
    """Model choice: groups with fewer rows than ``min_training_rows`` use the heuristic."""

    min_training_rows: int = 18
    # Relative cut-off for singular values when solving the normal equations.
    rcond: float = 1e-10


@dataclass(frozen=True)
class ModelSpec:
    utility_type: str
    target: str
    features: tuple[str, ...]
    weather_driver: str
    fallback_formula: str


MODEL_SPECS = (
    ModelSpec("electricity", "electric_kwh_per_sqft",
              ("month_index", "cdd", "hdd", "is_summer", "is_winter"), "cdd",
              "mean intensity x (1 + cdd) / (1 + mean cdd)"),
    ModelSpec("gas", "gas_therms_per_sqft",
              ("month_index", "hdd", "cdd", "heating_season", "is_winter"), "hdd",
              "mean intensity x (1 + hdd) / (1 + mean hdd)"),
)


@dataclass(frozen=True)
class Rule:
    order: int
    code: str
    title: str
    description: str


# Diagnostic rules in their fixed reporting order.
RULES = (
    Rule(1, "high_electricity_relative_to_expected",
         "Consistently High Electricity Relative To Expected",
         "Electricity use sits above the weather-adjusted expectation in most billed months."),
    Rule(2, "summer_electric_spike", "Summer Electric Spike",
         "Summer electricity rises well above expectation compared with the rest of the year."),
    Rule(3, "elevated_baseload", "Elevated Baseload",
         "Electricity outside the cooling months stays well above expectation, pointing to constant loads."),
    Rule(4, "high_gas_relative_to_expected",
         "Consistently High Gas Relative To Expected",
         "Gas use sits above the weather-adjusted expectation in most billed months."),
    Rule(5, "winter_gas_spike", "Winter Gas Spike",
         "Winter gas rises well above expectation compared with the rest of the year."),
    Rule(6, "negative_trend_over_time", "Negative Trend Over Time",
         "The ratio of actual to expected use drifts upward across the billing history."),
    Rule(7, "poor_data_quality_or_low_confidence", "Poor Data Quality Or Low Confidence",
         "Predictions are missing, the history is short, or the baseline rests on a weak or fallback model."),
)


@dataclass(frozen=True)
class DiagnosticSettings:
    high_ratio: float = 1.1
    high_share: float = 0.7
    high_mean: float = 1.15
    high_min_rows: int = 3
    spike_mean: float = 1.2
    spike_delta: float = 0.15
    spike_min_rows: int = 2
    baseload_min_rows: int = 4
    baseload_min_months: int = 3
    baseload_mean: float = 1.15
    trend_min_rows: int = 6
    trend_slope: float = 0.03
    trend_delta: float = 0.12
    quality_missing_share: float = 0.1
    quality_min_rows: int = 6
    quality_min_confidence: float = 0.5


@dataclass(frozen=True)
class Template:
    finding_code: str
    recommendation_code: str
    title: str
    category: str
    difficulty: str
    base_score: float
    usd_low: float
    usd_high: float
    tco2e_low: float
    tco2e_high: float
    why_it_matters: str
    payback_note: str


# Recommendation catalog: finding code, action code, title, category, difficulty,
# base score, yearly savings range in USD and in tCO2e.  Ranges are indicative.
CATALOG = (
    Template("high_electricity_relative_to_expected", "electric_schedule_optimization",
             "Optimize Equipment Scheduling And Setpoints", "operational", "low", 8.5,
             2000, 8000, 5, 20,
             "Equipment running outside occupied hours is the cheapest waste to remove.",
             "Usually recovered within months because only control changes are needed."),
    Template("high_electricity_relative_to_expected", "electric_system_tuning",
             "Tune Controls And Investigate High-Run-Time Equipment", "maintenance", "medium", 8.0,
             3000, 12000, 8, 28,
             "Drifted controls and worn equipment raise consumption quietly over time.",
             "Typically pays back within one to two years."),
    Template("summer_electric_spike", "cooling_plant_optimization",
             "Inspect Cooling Equipment And Optimize Summer Controls", "maintenance", "medium", 8.4,
             3000, 15000, 10, 40,
             "Cooling plant faults show up as summer peaks well above the weather-driven need.",
             "Often recovered within one or two cooling seasons."),
    Template("summer_electric_spike", "cooling_upgrade_screen",
             "Screen Major Cooling Retrofits Or Controls Upgrades", "capital", "high", 7.2,
             8000, 30000, 20, 75,
             "Persistent summer excess may need new equipment rather than tuning.",
             "Longer payback; screen against equipment age and incentives."),
    Template("elevated_baseload", "after_hours_load_reduction",
             "Reduce After-Hours Baseload", "operational", "low", 9.0,
             2500, 9500, 6, 24,
             "Loads that never switch off raise every month's bill, whatever the weather.",
             "Savings start immediately after schedules are corrected."),
    Template("elevated_baseload", "plug_load_controls",
             "Add Automated Plug Load Or Lighting Controls", "capital", "medium", 7.0,
             3000, 11000, 8, 26,
             "Automatic controls keep constant loads down without relying on occupants.",
             "Typically pays back in two to four years."),
    Template("high_gas_relative_to_expected", "boiler_reset_review",
             "Review Boiler Reset Strategy And Heating Schedules", "operational", "low", 8.3,
             1500, 6000, 10, 35,
             "Heating water kept hotter or longer than needed burns gas without comfort benefit.",
             "Usually recovered within one heating season."),
    Template("high_gas_relative_to_expected", "combustion_tune_up",
             "Perform Combustion Tuning And Heating System Maintenance", "maintenance", "medium", 8.1,
             2500, 9000, 15, 45,
             "Poor combustion and fouled heat exchangers waste fuel on every firing.",
             "Typically pays back within one to two years."),
    Template("winter_gas_spike", "heating_distribution_review",
             "Review Heating Distribution And Envelope Leakage Drivers", "maintenance", "medium", 8.2,
             2000, 10000, 18, 55,
             "Winter peaks beyond the weather need point to distribution losses or air leakage.",
             "Payback depends on the repairs found."),
    Template("negative_trend_over_time", "performance_drift_investigation",
             "Investigate Performance Drift Over Time", "maintenance", "medium", 8.6,
             2000, 10000, 8, 30,
             "A rising ratio of actual to expected use signals equipment or operations getting worse.",
             "Catching drift early avoids compounding losses."),
    Template("poor_data_quality_or_low_confidence", "improve_metering_and_data_quality",
             "Improve Metering Coverage And Data Quality", "operational", "low", 6.5,
             0, 3000, 0, 5,
             "Better data makes every other finding more reliable.",
             "Savings are indirect, through better targeted actions."),
)

# Multipliers of the ranking score.
GRADE_POINTS = {"low": 1, "medium": 2, "high": 3}
DIFFICULTY_POINTS = {"low": 3, "medium": 2, "high": 1}
CATEGORY_WEIGHTS = {"operational": 1.15, "maintenance": 1.0, "capital": 0.9}


@dataclass(frozen=True)
class AuditSettings:
    """Every tunable of one audit run.

    By default fragments are modelled as they are: two bills touching the same
    month give two rows.  With ``consolidate_months`` the fragments of each
    building, fuel and month are summed into one row before weather, features
    and models, so a month counts once however its bills were cut.
    """

    baseline: BaselineSettings = field(default_factory=BaselineSettings)
    diagnostics: DiagnosticSettings = field(default_factory=DiagnosticSettings)
    consolidate_months: bool = False
