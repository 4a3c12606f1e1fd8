"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every job has the signature ``(spark, data_dir) -> DataFrame``.  Jobs that
write (extracts, stores, streams) put their output in a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.config import run_dir
from cardiolens.functions import bands
from cardiolens.functions.parsing import parse_feed
from cardiolens.operators import filters, quality
from cardiolens.operators.cleaning import drop_incomplete
from cardiolens.operators.ids import max_id
from cardiolens.plans import cohorts, dashboard, deliveries, extracts, ingest, presets, reports, risk_model, scenarios
from cardiolens.plans.staging import stage_feed
from cardiolens.schema import PATIENT_COLUMNS
from cardiolens.sources.csv import flags_as_ints, read_csv, write_csv
from cardiolens.sources.layout import read_clustered, write_clustered
from cardiolens.sources.store import PatientStore, append_rows
from cardiolens.sources.tables import load_table, spread


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "patients")


# Reports over the patients table.


def disease_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per disease status and each status's share of all patients, in percent."""
    return reports.disease_distribution(_patients(spark, data_dir))


def cholesterol_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recorded cholesterol and patients per age group and gender, unrecorded readings left out."""
    return reports.cholesterol_by_age_gender(_patients(spark, data_dir))


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients over 50 with cholesterol above 240 and resting BP above 140, oldest first."""
    return reports.high_risk_patients(_patients(spark, data_dir))


def prevalence_by_chest_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, cases and percent with disease per chest pain code, highest rate first."""
    return reports.prevalence_by_chest_pain(_patients(spark, data_dir))


def angina_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age, patients and cases per exercise angina status and gender."""
    return reports.angina_by_gender(_patients(spark, data_dir))


def heart_rate_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest maximum heart rate and patients per age decade."""
    return reports.heart_rate_by_decade(_patients(spark, data_dir))


def risk_factor_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, cases and mean cholesterol per fasting blood sugar and exercise angina combination."""
    return reports.risk_factor_crosstab(_patients(spark, data_dir))


def statistics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-aggregated statistics extract: patients, cases and mean readings per gender and decade."""
    return extracts.statistics_extract(_patients(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients with the lowest ids, to check a load by eye."""
    return reports.preview(_patients(spark, data_dir), 10)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values outside the documented code domains, and repeated patient ids, per rule."""
    return quality.domain_violations(_patients(spark, data_dir))


# Extracts.


def demographics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-level demographics extract: id, age, gender, age group and outcome."""
    return extracts.demographics_extract(_patients(spark, data_dir))


def risk_factors_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-level risk factor extract: readings, flags, chest pain name and outcome."""
    return extracts.risk_factors_extract(_patients(spark, data_dir))


def master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master extract feeding the dashboard: all readings plus outcome and bands."""
    return extracts.master_extract(_patients(spark, data_dir))


# Dashboard datasets over all patients.


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline numbers: patients, prevalence, mean age and high-risk count."""
    return dashboard.kpi_summary(_patients(spark, data_dir))


def prevalence_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar chart data: patients with and without disease per age group."""
    return dashboard.prevalence_by_age_group(_patients(spark, data_dir))


def cholesterol_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram data: patients per 20 mg/dl cholesterol bin and category."""
    return dashboard.cholesterol_histogram(_patients(spark, data_dir))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat map data: disease rate and patients per age group and cholesterol category."""
    return dashboard.risk_heatmap(_patients(spark, data_dir))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie chart data: patients per gender and their share of all patients."""
    return dashboard.gender_share(_patients(spark, data_dir))


def disease_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie chart data: cases per gender and their share of all cases."""
    return dashboard.disease_by_gender(_patients(spark, data_dir))


def bp_vs_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: resting BP against maximum heart rate per patient, with outcome and age."""
    return dashboard.bp_vs_heart_rate(_patients(spark, data_dir))


def disease_trend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line chart data: cases at each year of age, per gender."""
    return dashboard.disease_trend_by_age(_patients(spark, data_dir))


def disease_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares trend line of cases by age per gender, with its fit."""
    return dashboard.disease_trend_line(_patients(spark, data_dir))


def chest_pain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bar data: patients per chest pain name and disease label."""
    return dashboard.chest_pain_breakdown(_patients(spark, data_dir))


def story_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind the dashboard story: patients, cases and rate per scene, dimension and value."""
    return dashboard.story_summary(_patients(spark, data_dir))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard label of each patient: bands, tier, bin and disease label."""
    return dashboard.patient_labels(_patients(spark, data_dir))


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, cases and disease rate per risk tier."""
    return dashboard.risk_tier_distribution(_patients(spark, data_dir))


# Dashboard filters.


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients inside the age slider span, 20 to 80 years."""
    return filters.filter_age(_patients(spark, data_dir), *filters.AGE_SPAN).select("patient_id", "age")


def filter_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female patients (the gender filter set to one value)."""
    return filters.filter_gender(_patients(spark, data_dir), "Female").select("patient_id", "gender")


def filter_cholesterol_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients inside the cholesterol slider span, 100 to 400 mg/dl."""
    rows = filters.filter_cholesterol(_patients(spark, data_dir), *filters.CHOLESTEROL_SPAN)
    return rows.select("patient_id", "cholesterol")


def filter_blood_pressure_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients inside the blood pressure slider span, 80 to 200 mm Hg."""
    rows = filters.filter_blood_pressure(_patients(spark, data_dir), *filters.BP_SPAN)
    return rows.select("patient_id", "resting_bp")


def filter_disease_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with disease (the disease status filter set to one value)."""
    rows = filters.filter_disease_status(_patients(spark, data_dir), filters.WITH_DISEASE)
    return rows.select("patient_id", "target")


def filter_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in the High or Medium risk tier."""
    rows = filters.filter_risk_level(_patients(spark, data_dir), ["High Risk", "Medium Risk"])
    return rows.select("patient_id", bands.risk_level("cholesterol", "resting_bp").alias("risk_level"))


# Feed parsing, validation and loading.


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "exam_feed"))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "exam_staged")


def _new_store(spark: SparkSession, job: str):
    return PatientStore(f"cardiology_{uuid.uuid4().hex[:12]}", location=f"{run_dir(spark, job)}/store")


def parse_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed parsed into its 14 readings, with malformed lines flagged."""
    return parse_feed(_feed(spark, data_dir))


def reject_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused feed lines with their reasons, appended to a fresh store's quarantine table and read back."""
    store = _new_store(spark, "reject_feed_rows")
    store.create(spark)
    load_id = uuid.uuid4().hex
    refused = ingest.rejected_feed_lines(ingest.assess_feed(_feed(spark, data_dir)))
    append_rows(refused.withColumn("load_id", F.lit(load_id)), store.quarantine)
    store.refresh(spark)
    return spark.table(store.quarantine).where(F.col("load_id") == load_id).drop("load_id")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feed load reconciled: lines read, refused per reason and loaded."""
    return ingest.audit_counts(ingest.assess_feed(_feed(spark, data_dir)))


def ingest_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into a fresh store, numbering after the given patients table."""
    store = _new_store(spark, "ingest_raw_feed")
    return ingest.load_feed(spark, _feed(spark, data_dir), store, known_patients=_patients(spark, data_dir)).loaded


def stage_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, write the well-formed lines as a header CSV and return them read back."""
    report = stage_feed(_feed(spark, data_dir), f"{run_dir(spark, 'stage_raw_feed')}/staged")
    return report.rows


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged exams whose fourteen readings are all present."""
    return drop_incomplete(_staged(spark, data_dir))


def conform_exam_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted staged readings typed as the patients table stores them."""
    return ingest.conform_staged(_staged(spark, data_dir))


def assign_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged exams numbered densely in arrival order after the highest existing id."""
    return ingest.staged_ids(_staged(spark, data_dir), max_id(_patients(spark, data_dir)))


def load_staged_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged exam file into a fresh store, numbering after the given patients table."""
    store = _new_store(spark, "load_staged_exams")
    return ingest.load_staged(spark, _staged(spark, data_dir), store, known_patients=_patients(spark, data_dir)).loaded


def profile_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the staged exam file: each column's type and non-null count."""
    return quality.profile(_staged(spark, data_dir))


def setup_patient_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store (twice, the second run a no-op), check the patients table fits it, list its columns."""
    store = _new_store(spark, "setup_patient_store")
    store.create(spark)
    store.create(spark)
    missing = set(PATIENT_COLUMNS) - set(_patients(spark, data_dir).columns)
    if missing:
        raise ValueError(f"patients table lacks columns {sorted(missing)}")
    return store.columns(spark)


# Extract files and layouts.


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard extracts as header CSV files and report their row counts."""
    out = run_dir(spark, "export_dashboard_extracts")
    return extracts.export_extracts(_patients(spark, data_dir), out, replace=True)


def extract_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master extract as CSV and read it back with its declared schema."""
    master = extracts.master_extract(_patients(spark, data_dir))
    path = f"{run_dir(spark, 'extract_csv_roundtrip')}/master"
    write_csv(master, path)
    return read_csv(spark, path, flags_as_ints(master).schema)


def write_clustered_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store patients partitioned by gender and outcome, ordered by age and cholesterol, read back."""
    path = f"{run_dir(spark, 'write_clustered_patients')}/patients"
    write_clustered(_patients(spark, data_dir), path)
    return read_clustered(spark, path)


# Scenario analyses over the staged exams.


def _clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "clinics")


def _limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "healthy_limits")


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk groups: exams, cases and rate per age, gender, BMI, cholesterol and smoking class."""
    return scenarios.risk_segments(_staged(spark, data_dir), min_size=30)


def regional_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence per region and area type, with region and overall totals."""
    return scenarios.regional_prevalence(_staged(spark, data_dir), _clinics(spark, data_dir))


def prevalence_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams, cases and disease rate per calendar month of examination."""
    return scenarios.prevalence_over_time(_staged(spark, data_dir))


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam's gap to the healthy limit of every measure, beside its risk tier."""
    return scenarios.benchmark_comparison(_staged(spark, data_dir), _limits(spark, data_dir))


def risk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in readings and risk tier between each person's successive exams."""
    return scenarios.risk_progress(_staged(spark, data_dir))


def personal_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: latest readings and tier, first tier, exams and limits exceeded."""
    limits = scenarios.limits_map(_limits(spark, data_dir))
    return scenarios.personal_health_summary(_staged(spark, data_dir), limits)


def population_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons with usable exams per region (within about 1%)."""
    return scenarios.population_by_region(_staged(spark, data_dir), _clinics(spark, data_dir))


def bmi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The body-mass index class of each exam."""
    return scenarios.bmi_categories(_staged(spark, data_dir))


def cholesterol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam's cholesterol status on the raw reading and category on the rounded one."""
    return scenarios.cholesterol_status(_staged(spark, data_dir))


def factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of clinical factors and the outcome."""
    return scenarios.factor_correlation(_patients(spark, data_dir))


# Saved filter presets and chart selections.


def _presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "filter_presets")


def _selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chart_selections")


def apply_filter_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patients each saved dashboard filter preset selects."""
    tagged = filters.tag_presets(_patients(spark, data_dir), _presets(spark, data_dir))
    return tagged.select("preset_id", "patient_id")


def kpi_by_filter_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers for each saved filter preset."""
    return presets.kpi_by_preset(_patients(spark, data_dir), _presets(spark, data_dir))


def cross_filter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patients matching the picks of each chart selection."""
    return filters.cross_filter(_patients(spark, data_dir), _selections(spark, data_dir))


def highlight_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every chart selection and patient, whether the patient is highlighted."""
    return filters.highlight(_patients(spark, data_dir), _selections(spark, data_dir))


def build_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard dataset for every saved preset and report each one's size."""
    out = run_dir(spark, "build_dashboard_datasets")
    return presets.refresh_datasets(_patients(spark, data_dir), _presets(spark, data_dir), out, replace=True)


# Feed and arrival monitoring.


def refusals_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending clinic: feed lines read, refused per reason, loaded and refused share."""
    return deliveries.refusals_by_clinic(_feed(spark, data_dir), _clinics(spark, data_dir))


def refusals_by_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused share of the feed lines per sending clinic and month of arrival."""
    return deliveries.refusals_by_clinic_month(_feed(spark, data_dir), _clinics(spark, data_dir))


def repeated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients stored again with equal readings, beside the first one."""
    return cohorts.repeated_patients(load_table(spark, data_dir, "patients"))


def cohort_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first examination and month since: people seen again, and how many had disease."""
    return cohorts.cohort_followup(_staged(spark, data_dir))


def disease_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people still free of disease after so many days, per risk tier at their first exam."""
    return cohorts.disease_free_survival(_staged(spark, data_dir))


def disease_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam's predicted chance of heart disease, trained on exams of other people."""
    return risk_model.disease_risk(_staged(spark, data_dir))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files delivered more than once, with their arrivals and sizes."""
    return deliveries.resent_deliveries(load_table(spark, data_dir, "exam_feed"))


def late_exam_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of examination: exams arriving more than 30 days late and their share."""
    return deliveries.late_exam_arrivals(_staged(spark, data_dir))
