"""Load the two XSDs used for validation and map message versions to them."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxintake.message import MESSAGE
from rxintake.operators.align import widened
from rxintake.sources.xsd_rules import declared_schema, is_fully_followed
from rxintake.storage import (
    exists,
    join_path,
    read_text_file,
    get_shared_root,
    write_text_file,
)

OLD_XSD = "xsdv1.xsd"
NEW_XSD = "xsdv2.xsd"
XSD_FILES = (OLD_XSD, NEW_XSD)

# Message versions validated against the old XSD. All other versions use the new one.
OLD_VERSIONS = ("2.0.1", "2.0.2", "2.0.3", "2.0.4", "2.0.5")


def xsd_for(version: Column) -> Column:
    """Return the XSD file name for a message version, or null if the version is null."""
    return F.when(version.isin(*OLD_VERSIONS), OLD_XSD).when(
        version.isNotNull(), NEW_XSD
    )


@dataclass(frozen=True)
class XsdSet:
    """The contents and executor-accessible paths of both XSDs, keyed by file name.

    The paths point to content-addressed copies in the shared directory. Executors that join late
    can still read them, and editing the originals cannot change validation results mid-run.
    """

    texts: Mapping[str, str]
    paths: Mapping[str, str]

    @cached_property
    def schema(self) -> StructType:
        """The message schema widened with the fields from these XSDs. Stable across batches."""
        supported_xsds = filter(is_fully_followed, self.texts.values())
        return reduce(widened, map(declared_schema, supported_xsds), MESSAGE)

    @cached_property
    def needs_inference(self) -> bool:
        """Whether valid messages may have fields outside :attr:`schema`, e.g. via a wildcard."""
        return not all(map(is_fully_followed, self.texts.values()))

    @classmethod
    def from_texts(cls, spark: SparkSession, texts: Mapping[str, str]) -> XsdSet:
        missing = [name for name in XSD_FILES if name not in texts]
        if missing:
            raise ValueError(f"missing XSD files: {missing}")
        for name in XSD_FILES:
            try:
                ElementTree.fromstring(texts[name])
            except ElementTree.ParseError as error:
                raise ValueError(f"{name} is not well-formed XML: {error}") from error
        paths = {name: _distribute_xsd(spark, texts[name]) for name in XSD_FILES}
        return cls({name: texts[name] for name in XSD_FILES}, paths)

    @classmethod
    def from_table(cls, xsd_table: DataFrame) -> XsdSet:
        """Load the XSDs from a table with one ``xsd_text`` per ``file_name``."""
        required_xsds = xsd_table.where(F.col("file_name").isin(*XSD_FILES)).select(
            "file_name", "xsd_text"
        )
        return cls.from_texts(xsd_table.sparkSession, dict(required_xsds.collect()))

    @classmethod
    def from_folder(cls, spark: SparkSession, xsd_dir: str) -> XsdSet:
        """Load the XSDs from a directory on any file system that Spark can read."""
        texts = {
            name: read_text_file(spark, join_path(xsd_dir, name)) for name in XSD_FILES
        }
        return cls.from_texts(spark, texts)


def _distribute_xsd(spark: SparkSession, text: str) -> str:
    name = f"{hashlib.sha256(text.encode()).hexdigest()}.xsd"
    path = join_path(get_shared_root(spark), "rxintake", "xsd", name)
    if not exists(spark, path) or read_text_file(spark, path) != text:
        write_text_file(spark, path, text)
    return path
