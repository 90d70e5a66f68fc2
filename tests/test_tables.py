"""Results written and read back. All rows are made up for the tests."""

import json

from fletch.sources import tables

ODD_TEXTS = [("a", 'say "hi", then go'), ("b", "two\nlines"), ("c", ""), ("d", None), ("e", "  padded "), ("f", "back\\slash"), ("g", "ünï")]


def test_json_files_become_one_row_each(spark, tmp_path):
    bodies = {"x.json": json.dumps({"items": [1, "two\nlines"]}, indent=1), "y.json": "{broken", "z.txt": "no"}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    assert {r.file_name: r.body for r in tables.read_json_files(spark, str(tmp_path)).collect()} == {
        n: b for n, b in bodies.items() if n.endswith("json")}
