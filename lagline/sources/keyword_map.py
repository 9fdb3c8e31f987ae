"""Built-in and CSV sources for the keyword map, used when it is not an input table."""

from pyspark.sql import DataFrame, SparkSession

from lagline.operators.execution import create_local_df
from lagline.schemas import INPUT_SCHEMAS

# Common foodborne pathogens as (name in outbreak reports, name in recall reasons, category).
COMMON_PATHOGENS = (
    ("Salmonella", "Salmonella", "Bacterial"),
    ("Listeria", "Listeria", "Bacterial"),
    ("Escherichia coli", "E. coli", "Bacterial"),
    ("Escherichia coli", "Escherichia coli", "Bacterial"),
    ("Campylobacter", "Campylobacter", "Bacterial"),
    ("Clostridium", "Clostridium", "Bacterial"),
    ("Bacillus", "Bacillus", "Bacterial"),
    ("Staphylococcus", "Staphylococcus", "Bacterial"),
    ("Norovirus", "Norovirus", "Viral"),
    ("Hepatitis A", "Hepatitis A", "Viral"),
    ("Cyclospora", "Cyclospora", "Parasitic"),
    ("Cryptosporidium", "Cryptosporidium", "Parasitic"),
)


def default_keyword_map(spark: SparkSession) -> DataFrame:
    """Return the built-in keyword map for the public recall and outbreak feeds."""
    return create_local_df(spark, COMMON_PATHOGENS, INPUT_SCHEMAS["pathogen_mapping"])


def read_keyword_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained map from CSV, failing on a header mismatch or malformed row."""
    return spark.read.csv(
        path,
        schema=INPUT_SCHEMAS["pathogen_mapping"],
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
