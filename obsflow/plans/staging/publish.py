"""Publish files that are new or differ in size to an object store, and audit checksums for same-size changes."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, octet_length

from obsflow.sources.files import (
    copy_files,
    get_file_size,
    list_files,
    qualify_path,
    write_files,
)
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.stored import WHOLE_TABLE_PART, VersionedFolder
from obsflow.sources.tables import read_table, read_text_table

log = logging.getLogger(__name__)

KEY_PREFIX = "raw/"


def plan_publication(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Decide whether to ``upload``, ``replace`` or ``skip`` each local file.

    Both listings have ``path`` and ``size_bytes``. Only sizes are compared, so no object has to be read;
    ``audit_contents`` detects same-size changes. Remote objects without a local file are ignored.
    """
    action_sql = """CASE WHEN stored_bytes IS NULL THEN 'upload'
                     WHEN stored_bytes = local_bytes THEN 'skip'
                     ELSE 'replace' END AS action"""
    return (
        local.selectExpr("path", "size_bytes AS local_bytes")
        .join(remote.selectExpr("path", "size_bytes AS stored_bytes"), "path", "left")
        .selectExpr("*", action_sql)
    )


def publish(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish a file to the key ``target``, or a folder or export under that prefix, and return the plan."""
    return (publish_folder if get_file_size(spark, source) is None else publish_file)(
        spark, source, target
    )


def publish_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy one file to the key ``target``, possibly renaming it, unless an object of the same size exists there."""
    if (source_size := get_file_size(spark, source)) is None:
        raise FileNotFoundError(f"No file at {source}")
    (source_folder, file_name), (target_folder, key) = (
        posixpath.split(qualify_path(spark, path)) for path in (source, target)
    )
    local, remote = (
        spark.range(1).select(
            lit(key).alias("path"), lit(size_bytes).cast("bigint").alias("size_bytes")
        )
        for size_bytes in (source_size, get_file_size(spark, target))
    )
    return _execute_publication_plan(
        plan_publication(local, remote), lit(file_name), source_folder, target_folder
    )


def publish_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy new and resized files under ``source`` to the same paths under ``target``, and return the plan.

    For a merged export, only the current version's part files are copied. The version is committed at ``target``
    after all of them are copied, so a load never sees a partial export.
    """
    export = VersionedFolder(spark, source)
    published = VersionedFolder(spark, target)
    if not export.exists():
        return _copy_changed(spark, source, target)
    current_parts = export.parts()
    version = current_parts[WHOLE_TABLE_PART].partition("/")[0]
    plan = _copy_changed(spark, export.path(version), published.path(version))
    if published.parts() != current_parts:
        published.commit(current_parts, export.schema())
    return plan


def publish_archive(
    snapshot_files: DataFrame, store_objects: DataFrame, target: str
) -> DataFrame:
    """Write new and resized archived files to their keys in ``target``, and return the plan.

    ``store_objects`` is the object store's inventory. It may be stale, so a live listing of ``target``
    takes precedence, which makes reruns idempotent.
    """
    files = snapshot_files.select(
        _object_key().alias("path"), col("file_text").alias("content")
    )
    target_listing = list_files(snapshot_files.sparkSession, target, missing_ok=True)
    inventory = store_objects.selectExpr("object_key AS path", "size_bytes")
    remote = inventory.join(target_listing, "path", "left_anti").unionByName(
        target_listing
    )
    local = files.selectExpr("path", "bigint(octet_length(content)) AS size_bytes")
    plan = materialize(plan_publication(local, remote), "publication")
    changed = files.join(plan.filter("action <> 'skip'"), "path", "left_semi")
    log.info("Published %d files to %s", write_files(changed, target), target)
    return plan.withColumnRenamed("path", "object_key")


def audit_contents(snapshot_files: DataFrame, store_objects: DataFrame) -> DataFrame:
    """Reconcile local files and remote objects into a ``verdict`` per key, comparing MD5 digests where available."""
    local = snapshot_files.select(
        _object_key().alias("object_key"),
        octet_length("file_text").cast("bigint").alias("local_bytes"),
        md5("file_text").alias("digest"),
    )
    remote = store_objects.filter(col("object_key").startswith(KEY_PREFIX)).selectExpr(
        "object_key", "size_bytes AS stored_bytes", "etag"
    )
    verdict_sql = r"""CASE WHEN stored_bytes IS NULL THEN 'unpublished'
                       WHEN local_bytes IS NULL THEN 'orphan'
                       WHEN local_bytes <> stored_bytes THEN 'size_differs'
                       WHEN etag IS NULL OR etag NOT RLIKE r'^[0-9a-f]{32}\z' THEN 'unverified'
                       WHEN etag <> digest THEN 'content_differs'
                       ELSE 'same' END AS verdict"""
    return local.join(remote, "object_key", "full").selectExpr(
        "object_key", "local_bytes", "stored_bytes", verdict_sql
    )


def publish_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived files that are missing from the store's inventory or listed with a different size."""
    files = read_text_table(spark, data_dir, "snapshot_files")
    objects = read_table(spark, data_dir, "store_objects")
    return publish_archive(files, objects, new_scratch_folder(spark, "store"))


def publish_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archived files with the store's inventory by size and checksum."""
    return audit_contents(
        read_table(spark, data_dir, "snapshot_files"),
        read_table(spark, data_dir, "store_objects"),
    )


def _copy_changed(spark: SparkSession, source: str, target: str) -> DataFrame:
    local = list_files(spark, source)
    remote = list_files(spark, target, missing_ok=True)
    return _execute_publication_plan(
        materialize(plan_publication(local, remote), "publication"),
        col("path"),
        source,
        target,
    )


def _execute_publication_plan(
    plan: DataFrame, source_path: Column, source: str, target: str
) -> DataFrame:
    changed = plan.filter("action <> 'skip'").withColumn("source_path", source_path)
    log.info("Published %d files to %s", copy_files(changed, source, target), target)
    return plan


def _object_key() -> Column:
    return concat(lit(KEY_PREFIX), "file_path")
