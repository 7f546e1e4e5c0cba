"""Folders that contain one Parquet dataset per table."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType, StructType

from martshift.concurrency import run_concurrently, compute_once
from martshift.errors import SourceError
from martshift.sources.files import Folder
from martshift.sources.footers import file_schemas
from martshift.sources.schemas import FEED, FEED_NULLABLE_COLUMNS, SourceKind
from martshift.sources.workspace import COMPACT_WRITE_OPTIONS

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A thread-safe mapping of tables, each built once by ``build(name)`` on first access."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._build = build
        self._tables: dict[str, Future] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return compute_once(self._tables, name, lambda: self._build(name))

    @property
    def used(self) -> set[str]:
        """The names of the tables accessed so far."""
        return set(self._tables)


def replace_tables(tables: Tables, replacements: Tables) -> Tables:
    """Return ``tables`` with entries overridden by ``replacements``, such as filtered copies or streams."""
    return LazyTables(
        tables,
        lambda name: replacements[name] if name in replacements else tables[name],
    )


def find_datasets(
    spark: SparkSession, path: str, among: Collection[str] | None = None
) -> dict[str, str]:
    """Map table name to path for each ``name.parquet`` or subfolder ``name``, optionally limited to ``among``."""
    folder = Folder(spark, path)
    datasets = {}
    for entry in folder.names():
        name = entry.removesuffix(".parquet")
        if (among is None or name in among) and (
            name != entry or folder.holds_folder(entry)
        ):
            if name in datasets:
                raise SourceError(f"{path} holds table {name} twice")
            datasets[name] = escape_glob(folder.child(entry))
    return datasets


def open_datasets(
    spark: SparkSession, path: str, among: Collection[str] | None = None
) -> Tables:
    """Lazily load the tables in a folder, inferring each schema from its files."""
    datasets = find_datasets(spark, path, among)
    return LazyTables(datasets, lambda name: spark.read.parquet(datasets[name]))


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class SourceFolder(LazyTables):
    """The tables of a source folder, read with their declared schemas. Other entries in the folder are ignored.

    On first access, every file of a table is validated. A missing or mistyped column raises an error that names it.
    """

    def __init__(self, spark: SparkSession, path: str, kind: SourceKind = FEED):
        super().__init__(kind.schemas, self._read)
        self.spark = spark
        self.path = path
        self.kind = kind
        self._datasets = find_datasets(spark, path, among=kind.schemas)
        if not self._datasets:
            raise SourceError(f"no data files in {path}")

    def holds(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return name in self._datasets

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of the existing and future files in its dataset.

        Future files cannot be validated up front, so a feed stream fails on a null in a non-nullable column.
        """
        declared_schema = StructType.fromDDL(self.kind.schemas[name])
        files = self._scan(name, declared_schema).inputFiles()
        reader = self.spark.readStream.schema(
            self._stored_schema(name, declared_schema, files)
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source accepts a single-file dataset only if its path is a glob pattern.
        parent, _, entry = self._datasets[name].rpartition("/")
        df = reader.parquet(f"{parent}/{{{entry}}}").to(declared_schema)
        required_columns = (
            set(df.columns) - set(FEED_NULLABLE_COLUMNS.get(name, ()))
            if self.kind is FEED
            else ()
        )
        errors = {
            column: raise_error(f"column {name}.{column} is missing or null")
            for column in required_columns
        }
        return df.withColumns(
            {column: coalesce(column, error) for column, error in errors.items()}
        )

    def verified(self, without: Collection[str] = ()) -> "SourceFolder":
        """Validate every table eagerly, so that a job fails before writing any output.

        ``without`` names tables that the job does not need.
        """
        names = [name for name in self if name not in without]
        self._require(names)
        run_concurrently(self.spark, names, self.__getitem__)
        return self

    def _require(self, names: Iterable[str]) -> None:
        missing = [name for name in names if name not in self._datasets]
        if missing:
            raise SourceError(
                f"{self.path} is no complete {self.kind.name} folder: missing {', '.join(missing)}"
            )

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        self._require([name])
        return self.spark.read.schema(schema).parquet(self._datasets[name])

    def _read(self, name: str) -> DataFrame:
        declared_schema = StructType.fromDDL(self.kind.schemas[name])
        df = self._scan(name, declared_schema)
        if not (files := df.inputFiles()):
            raise SourceError(f"table {name} has no readable data files")
        read_schema = self._stored_schema(name, declared_schema, files)
        return (
            df
            if read_schema == declared_schema == df.schema
            else self._scan(name, read_schema).to(declared_schema)
        )

    def _stored_schema(
        self, name: str, declared_schema: StructType, files: list[str]
    ) -> StructType:
        """Validate the file schemas and return the declared columns with types wide enough to read every file."""
        type_maps = [
            {field.name: field.dataType for field in schema}
            for schema in file_schemas(self.spark, files)
        ]
        for column in {column for type_map in type_maps for column in type_map}:
            if f"{name}.{column}" in self.kind.foreign_columns:
                raise SourceError(
                    f"{self.path} is no {self.kind.name} folder: it has the column {name}.{column}"
                )
        read_schema = StructType()
        for field in declared_schema:
            is_partition_col = all(f"/{field.name}=" in file for file in files)
            file_types = (
                {field.dataType}
                if is_partition_col
                else {type_map.get(field.name) for type_map in type_maps}
            )
            if None in file_types:
                raise SourceError(f"table {name} is missing column {field.name}")
            for file_type in file_types:
                if not _is_lossless_cast(file_type, field.dataType):
                    mismatch = f"{file_type.simpleString()}, not {field.dataType.simpleString()}"
                    raise SourceError(f"column {name}.{field.name} is {mismatch}")
            read_schema.add(field.name, _widest_type(file_types))
        return read_schema


def _widest_type(dtypes: set[DataType]) -> DataType:
    first, *others = dtypes
    if not others:
        return first
    return (
        LongType()
        if isinstance(first, IntegralType)
        else DecimalType(38, max(dtype.scale for dtype in dtypes))
    )


def _is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    """Return whether a cast either preserves every value or fails, never silently changing one."""
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return from_type.scale <= to_type.scale
    return from_type == to_type or (
        isinstance(from_type, IntegralType) and isinstance(to_type, IntegralType)
    )


def publish(
    source: SourceFolder,
    output_dir: str,
    names: Iterable[str],
    build: Callable[[str], DataFrame],
) -> Tables:
    """Write ``build(name)`` to ``output_dir/name`` for each name, and return the written tables.

    Each dataset overwrites any complete or partial output of an earlier run. Other entries are left untouched.
    Nothing is written if that would overwrite the input or anything other than Spark part files.
    """
    spark = source.spark
    folder = Folder(spark, output_dir)
    names = list(names)
    source_uri = f"{Folder(spark, source.path).uri}/"
    if source_uri == f"{folder.uri}/" or any(
        source_uri.startswith(f"{folder.child(name)}/") for name in names
    ):
        raise SourceError(
            f"writing to {output_dir} would replace the input in {source.path}"
        )
    for name in names:
        if unknown := [
            entry
            for entry in Folder(spark, folder.child(name)).names()
            if not entry.startswith("part-")
        ]:
            raise SourceError(
                f"{folder.child(name)} is not an earlier output: it holds {unknown[0]}"
            )

    def write_table(name: str) -> DataFrame:
        df = build(name)
        df.write.mode("overwrite").options(**COMPACT_WRITE_OPTIONS).parquet(
            folder.child(name)
        )
        return spark.read.schema(df.schema).parquet(escape_glob(folder.child(name)))

    return run_concurrently(spark, names, write_table)
