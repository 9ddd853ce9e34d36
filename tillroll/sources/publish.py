"""Replacing several stored tables together.

New tables are written once, to a folder beside the target (``<target>.incoming/<run>``). When all of
them are complete, the folder is marked ready and its tables are renamed into the target. Readers
that go through :func:`tillroll.sources.store.read_table` see the new tables from the moment of the
mark, and the old ones before. A run that is stopped in between is finished by the next one.

Replaced tables are moved to ``<target>.previous/<run>``, from where they can be put back. Nothing
here deletes them; remove them when they are no longer wanted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.sources.files import children, exists, move, remove_own_folder, touch
from tillroll.sources.store import READY, incoming, run_folder


def previous(target_dir: str) -> str:
    """Where tables are kept that others have replaced, in one folder per run."""
    return f"{target_dir.rstrip('/')}.previous"


def replaced(target_dir: str, folder: str) -> str:
    """Where the tables are kept that those of the published ``folder`` have replaced."""
    return f"{previous(target_dir)}/{folder.rstrip('/').rpartition('/')[2]}"


@contextmanager
def publishing(spark: SparkSession, target_dir: str | None, job: str) -> Iterator[str]:
    """A folder for complete new tables. When the block ends they replace those of ``target_dir``; if
    it fails, nothing changes. Without a target the folder is a new one and stays."""
    if target_dir is None:
        yield run_folder(spark, job)
        return
    folder = f"{incoming(target_dir)}/{uuid.uuid4().hex}"
    try:
        yield folder
    except BaseException:
        if exists(spark, folder):
            remove_own_folder(spark, folder)
        raise
    finish_publishing(spark, target_dir)
    touch(spark, f"{folder}/{READY}")
    _move_in(spark, folder, target_dir)
    remove_own_folder(spark, folder)


def finish_publishing(spark: SparkSession, target_dir: str) -> None:
    """Move in what an earlier run had marked ready but not moved completely."""
    for folder in children(spark, incoming(target_dir)):
        if exists(spark, f"{folder}/{READY}"):
            _move_in(spark, folder, target_dir)


def _move_in(spark: SparkSession, folder: str, target_dir: str) -> None:
    target = target_dir.rstrip("/")
    for table in children(spark, folder):
        name = table.rstrip("/").rpartition("/")[2]
        if name.startswith((READY, f".{READY}")):
            continue
        if exists(spark, f"{target}/{name}"):
            move(spark, f"{target}/{name}", f"{replaced(target, folder)}/{name}")
        move(spark, table, f"{target}/{name}")
    # last, so that until then readers find here what has not been moved
    move(spark, f"{folder}/{READY}", f"{folder}/_DONE")
