"""Sources and sinks: workbooks written by hand with zipfile, text conform with its
quarantine, the JDBC round trip, the replace-on-write staging area and small streams."""

from __future__ import annotations

import os
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans.inputs import prepared
from tidemark.schemas import  FILINGS
from tidemark.session import new_workspace
from tidemark.sources.staging import StagingArea
from tidemark.streaming import filings as fstream

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_xlsx(path: str, sheet_rows: str, shared: list[str]) -> None:
    """A minimal workbook: shared strings, a date style (index 1) and one sheet."""
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Лист1" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>')


def test_staging_keeps_what_a_reader_has_opened(spark, scratch):
    area = StagingArea(spark, scratch)
    area.replace(spark.range(5))
    opened = area.read()
    area.replace(spark.range(3))
    assert opened.count() == 5 and area.read().count() == 3


def test_staging_replaces_whole_contents(spark, scratch):
    area = StagingArea(spark, scratch)
    area.replace(spark.range(5))
    area.replace(spark.range(3).withColumn("id", F.col("id") + 100))
    assert sorted(r[0] for r in area.read().collect()) == [100, 101, 102]


def test_own_funds_stream_resumes_from_checkpoint(spark, small):
    t, h = prepared(spark, small)
    base = new_workspace(spark, "stream-test")
    src, sink, ckpt = f"{base}/src", f"{base}/sink", f"{base}/ckpt"
    early = t.own_funds.where(F.col("received_at") < datetime(2023, 1, 1))
    late = t.own_funds.where(F.col("received_at") >= datetime(2023, 1, 1))
    early.write.parquet(f"{src}/a")
    stream = spark.readStream.schema(FILINGS).option("recursiveFileLookup", "true").parquet(src)
    fstream.own_funds_stream(stream, t, h, sink, ckpt)
    late.write.parquet(f"{src}/b")
    stream = spark.readStream.schema(FILINGS).option("recursiveFileLookup", "true").parquet(src)
    fstream.own_funds_stream(stream, t, h, sink, ckpt)
    from tidemark.plans import reporting

    got = Counter(tuple(r) for r in spark.read.parquet(sink).select("dates", "inn", "name", "value").collect())
    want = Counter(tuple(r) for r in reporting.own_funds_series(spark, small).collect())
    assert got == want
