"""Column lists and schemas of the input tables. Schemas are always explicit, never inferred."""

from collections.abc import Iterable

# Recall record fields stored in the raw table, in column order.
RECALL_COLUMNS = (
    "status",
    "city",
    "state",
    "country",
    "classification",
    "product_type",
    "event_id",
    "recalling_firm",
    "address_1",
    "postal_code",
    "voluntary_mandated",
    "initial_firm_notification",
    "distribution_pattern",
    "recall_number",
    "product_description",
    "product_quantity",
    "reason_for_recall",
    "recall_initiation_date",
    "center_classification_date",
    "termination_date",
    "report_date",
    "code_info",
)

# Headers of the outbreak export columns stored in the raw table, in column order.
OUTBREAK_HEADERS = (
    "Year",
    "Month",
    "State",
    "Primary Mode",
    "Etiology",
    "Serotype or Genotype",
    "Etiology Status",
    "Setting",
    "Illnesses",
    "Hospitalizations",
    "Deaths",
    "Food Vehicle",
    "Food Contaminated Ingredient",
    "IFSAC Category",
    "Water Exposure",
    "Water Type",
    "Animal Type",
)
OUTBREAK_COLUMNS = tuple(
    header.lower().replace(" ", "_") for header in OUTBREAK_HEADERS
)

# FDA recall classes, most severe first.
RECALL_CLASSES = ("Class I", "Class II", "Class III")
MOST_SEVERE_CLASS = RECALL_CLASSES[0]

MAPPING_COLUMNS = ("pathogen_keyword", "fda_keyword", "pathogen_category")
HARM_COLUMNS = ("illnesses", "hospitalizations", "deaths")


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares each of the given columns as a string."""
    return ", ".join(f"`{name}` string" for name in columns)


FILE_SCHEMA = "file_id bigint, run_date date, content string"

INPUT_SCHEMAS = {
    "raw_recalls": f"{string_schema(RECALL_COLUMNS)}, ingested_at timestamp",
    "raw_outbreaks": f"{string_schema(OUTBREAK_COLUMNS)}, ingested_at timestamp",
    "pathogen_mapping": string_schema(MAPPING_COLUMNS),
    "recall_pages": (
        "fetch_id bigint, page_offset bigint, run_date date, fetched_at timestamp, "
        "status_code int, body string"
    ),
    "recall_files": FILE_SCHEMA,
    "outbreak_files": FILE_SCHEMA,
    "recall_updates": (
        f"delivery_id bigint, run_date date, {string_schema(RECALL_COLUMNS)}, ingested_at timestamp"
    ),
}
