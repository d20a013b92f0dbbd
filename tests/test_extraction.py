from pyspark.sql import functions as F

from maskspark.functions.symbols import declarations
from maskspark.plans.extraction_jobs import resolve_path

# A made-up source file for the test.
SOURCE = """<?php

/**
 * Free helper.
 */
function helper_one(string $v): string
{
    return trim($v, '{}');
}

/**
 * High and low water of one harbour.
 */
final class TideTable
{
    /**
     * Metres between two gauge readings.
     */
    public function range(int $high, int $low): int
    {
        // a brace in a comment: {
        return $high - $low;
    }

    private function other(): string
    {
        return "}";
    }
}
"""


def test_declarations():
    decls = {(d["kind"], d["name"]): d for d in declarations(SOURCE)}
    assert (decls[("function", "helper_one")]["start_line"], decls[("function", "helper_one")]["end_line"]) == (6, 9)
    cls = decls[("class", "TideTable")]
    assert (cls["start_line"], cls["end_line"]) == (14, 29)
    span = decls[("method", "range")]
    assert (span["start_line"], span["end_line"]) == (19, 23)
    assert "Metres between" in span["doc_block"]
    assert span["source_code"].startswith("    public function range")
    assert decls[("method", "other")]["doc_block"] is None


def test_unbalanced_file_has_no_declarations():
    assert declarations("<?php\nfunction broken() {\n  if (true) {\n}\n") == []


def test_path_folding(spark):
    rows = [("harbour/north/../../../logs/tide.txt",), ("app/./x//y.php",), ("../a",), ("a/b/../c",), ("",)]
    df = spark.createDataFrame(rows, "p string")
    got = [(r.x.resolved, r.x.escaped) for r in df.select(resolve_path(F.col("p")).alias("x")).collect()]
    assert got == [("logs/tide.txt", True), ("app/x/y.php", False), ("a", True), ("a/c", False), ("", False)]


def _names(text):
    return [(d["kind"], d["name"], d["parent"], d["start_line"], d["end_line"]) for d in declarations(text)]


def test_declarations_that_share_a_line():
    # A made-up source text for the test.
    text = "<?php\nclass Buoy { public function drift(int $knots): int { return $knots; } function sink() {} }\n"
    assert _names(text) == [("class", "Buoy", None, 2, 2), ("method", "drift", "Buoy", 2, 2), ("method", "sink", "Buoy", 2, 2)]
    assert declarations(text)[1]["source_code"] == "public function drift(int $knots): int { return $knots; }"


def test_attributes_heredocs_and_distant_comments():
    # A made-up source text for the test.
    text = """<?php
interface Pier {
    /** Boats moored. */
    #[Counted(Pier::class)]
    public function moored(): int;
}

/** Belongs to nothing. */

function lantern() {
    $text = <<<END
    function ghost() { {
    END;
    $keeper = new class(1) { function light() { return "}"; } };
    return array_map(function ($x) { return $x::class; }, [$text]);
}
"""
    assert _names(text) == [("method", "moored", "Pier", 4, 5), ("function", "lantern", None, 10, 16),
                            ("method", "light", None, 14, 14)]
    got = declarations(text)
    assert got[0]["doc_block"] == "/** Boats moored. */"
    assert got[1]["doc_block"] is None


def test_texts_without_declarations():
    assert declarations(None) == declarations("") == declarations("<p>function f() {}</p> <?php $a->class; ?> {") == []
