"""Schema of the description document: its two sections, their fields and target collections."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """Mapping from a document key to a store column, with a default for when the key is missing.

    The default also determines the type: string, boolean or array of strings.
    """

    key: str
    column: str
    default: str | bool | tuple = ""
    required: bool = True

    @property
    def sql_type(self) -> str:
        """The Spark SQL type of the field's column."""
        return {str: "string", bool: "boolean", tuple: "array<string>"}[
            type(self.default)
        ]


@dataclass(frozen=True)
class Collection:
    """Mapping from a document section to a store table and its key columns."""

    name: str
    table: str
    keys: tuple[str, ...]
    fields: tuple[Field, ...]


DATASETS = Collection(
    name="DatasetMetadata",
    table="stored_datasets",
    keys=("full_table_name",),
    fields=(
        Field("tableName", "table_name"),
        Field("athenaTableName", "full_table_name"),
        Field("description", "description"),
        Field("answerableQuestions", "answerable_questions", "[]"),
        Field("llmHints", "llm_hints", "{}"),
        Field("dataOwner", "data_owner", "Engineering Team"),
        Field("sourceSystem", "source_system", "AWS Glue Catalog"),
    ),
)

COLUMNS = Collection(
    name="Column",
    table="stored_columns",
    keys=("parent_table", "column_name"),
    fields=(
        Field("columnName", "column_name"),
        Field("athenaDataType", "data_type", "string"),
        Field("parentAthenaTableName", "parent_table"),
        Field("description", "description"),
        Field("businessName", "business_name"),
        Field("semanticType", "semantic_type", "general"),
        Field("sqlUsagePattern", "sql_usage_pattern"),
        Field("sampleValues", "sample_values", ()),
        Field("foreignKeyInfo", "foreign_key_info", "{}", required=False),
        Field("isPrimaryKey", "is_primary_key", False, required=False),
        Field("dataClassification", "data_classification", "Internal", required=False),
    ),
)

COLLECTIONS = (DATASETS, COLUMNS)
