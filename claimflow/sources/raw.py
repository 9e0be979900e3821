"""Raw layer: release files read exactly as delivered, every column as text.

Nothing is trimmed, re-cased, typed or dropped here; typing happens in
staging where bad values become NULL and the quality rules count them.
Column names are matched case-insensitively and kept in lower case, so a
CSV header `DESYNPUF_ID` and a Parquet column `desynpuf_id` are the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimflow.functions.parsing import quote_ident

BENE_YEARS = (2008, 2009, 2010)

# Release file names per raw table. `years` are the first and last year of the
# release, and beneficiary files are also named after their own year.
CSV_RELEASE_FILES = {
    "bene": "DE1_0_{year}_Beneficiary_Summary_File_Sample_{sample}.csv",
    "inpatient": "DE1_0_{years}_Inpatient_Claims_Sample_{sample}.csv",
    "outpatient": "DE1_0_{years}_Outpatient_Claims_Sample_{sample}.csv",
    "pde": "DE1_0_{years}_Prescription_Drug_Events_Sample_{sample}.csv",
}
PARQUET_RELEASE_FILES = {
    "bene": "bene_{year}.parquet",
    "inpatient": "inpatient_claims.parquet",
    "outpatient": "outpatient_claims.parquet",
    "pde": "drug_events.parquet",
}


def _lower_text(df: DataFrame) -> DataFrame:
    """Lower-case column names and text-only values; a no-op when already so."""
    fields = df.schema.fields
    if all(isinstance(f.dataType, StringType) and f.name == f.name.lower() for f in fields):
        return df
    return df.selectExpr(*[
        (f"{quote_ident(f.name)}" if isinstance(f.dataType, StringType)
         else f"CAST({quote_ident(f.name)} AS STRING)") + f" AS {quote_ident(f.name.lower())}"
        for f in fields])


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one headered CSV file with every column as text.

    Empty fields are NULL; other values are kept byte for byte, spaces
    included. Quoted fields use doubled inner quotes. A row with too many
    or too few fields fails the read instead of being padded. A file with
    only a header gives an empty table with the header's columns.
    """
    header = (spark.read.option("header", "false").option("inferSchema", "false")
              .option("escape", '"').csv(path).limit(1).collect())
    if not header:
        raise ValueError(f"{path}: no header line")
    names = [str(n) for n in header[0]]
    schema = StructType([StructField(n, StringType(), True) for n in names])
    df = (spark.read.schema(schema)
          .option("header", "true")
          .option("escape", '"')
          .option("mode", "FAILFAST")
          # Rows are checked whole even where a query reads only some columns.
          .option("columnPruning", "false")
          .option("enforceSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return _lower_text(df)


def read_raw_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one delivered table with every column it has, as text, from CSV or Parquet."""
    if fmt == "csv":
        return read_raw_csv(spark, path)
    return _lower_text(spark.read.parquet(path))


def union_by_year(frames: Mapping[int, DataFrame], tag: str = "file_year") -> DataFrame:
    """Tag each yearly frame with its year (int) and stack them by column name.

    Columns missing from a year are NULL on its rows; repeated rows stay.
    """
    tagged = [df.withColumn(tag, F.lit(int(year))) for year, df in sorted(frames.items())]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    front = [c for c in out.columns if c != tag]
    return out.select(*front, tag)


def release_paths(release_dir: str, fmt: str = "parquet", files: Mapping | None = None,
                  sample: int = 1, years: Sequence[int] = BENE_YEARS) -> dict:
    """Path of each table of a release; `bene` has one for each year."""
    files = files or (CSV_RELEASE_FILES if fmt == "csv" else PARQUET_RELEASE_FILES)
    span = f"{min(years)}_to_{max(years)}"

    def path(name: str, year: int | None = None) -> str:
        return f"{release_dir.rstrip('/')}/{name.format(sample=sample, years=span, year=year)}"

    return {"bene": {y: path(files["bene"], y) for y in years},
            **{t: path(files[t]) for t in ("inpatient", "outpatient", "pde")}}


def load_release(spark: SparkSession, release_dir: str, fmt: str = "parquet",
                 files: Mapping | None = None, sample: int = 1,
                 years: Sequence[int] = BENE_YEARS) -> dict[str, DataFrame]:
    """Map a release folder to the raw tables `raw_bene`, `raw_inpatient`,
    `raw_outpatient` and `raw_pde` (text only; beneficiaries get `file_year`).

    Every delivered column is kept.
    """
    paths = release_paths(release_dir, fmt, files, sample, years)
    bene = union_by_year({y: read_raw_table(spark, p, fmt) for y, p in paths["bene"].items()})
    return {"raw_bene": bene, **{f"raw_{t}": read_raw_table(spark, paths[t], fmt)
                                 for t in ("inpatient", "outpatient", "pde")}}
