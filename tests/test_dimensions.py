"""Dimension folders: first-line JSON objects merged per folder, shapes resolved per dimension."""

import os

import pytest

from tessera.sources import dimensions as D


def write_dir(base, name, files):
    path = os.path.join(base, name)
    os.makedirs(path)
    for fname, text in files.items():
        with open(os.path.join(path, fname), "w") as f:
            f.write(text)
    return path


def dims(spark, path):
    return {r.name: r.value for r in D.merge_dimensions(D.read_dimension_dir(spark, path)).collect()}


def test_files_merge_and_marker_is_ignored(spark, scratch):
    p = write_dir(scratch, "dims1", {"part-00000": '{"users": 6}\n', "part-00001": '  {"items": 4}  \n', "_SUCCESS": ""})
    assert dims(spark, p) == {"users": 6, "items": 4}


def test_second_line_and_non_numeric_values_are_ignored(spark, scratch):
    p = write_dir(scratch, "d", {"part-00000": '{"users": 6, "note": "x", "f": 1.5, "s": "32"}\n{"users": 1}\n'})
    assert dims(spark, p) == {"users": 6, "s": 32}


def test_later_file_wins(spark, scratch):
    p = write_dir(scratch, "d", {"part-00000": '{"users": 6}', "part-00001": '{"users": 8}'})
    assert dims(spark, p) == {"users": 8}


def test_not_json_fails(spark, scratch):
    p = write_dir(scratch, "bad", {"part-00000": "users=3 items=4\n"})
    with pytest.raises(Exception, match="JSON object"):
        dims(spark, p)


def test_resolution_order(spark, scratch):
    d1 = dims(spark, write_dir(scratch, "dims1", {"part-00000": '{"users": 6}', "part-00001": '{"items": 4}'}))
    d2 = dims(spark, write_dir(scratch, "dims2", {"part-00000": '{"users": 8}'}))
    names = ("users", "items")
    assert D.resolve(names, [d1]) == (6, 4)
    assert D.resolve(names, [d1, d2]) == (8, 4)
    assert D.resolve(names, [d1, d2], literal=(10, None)) == (10, 4)
    assert D.resolve(names, [], inferred=(6, 4)) == (6, 4)
    with pytest.raises(ValueError):
        D.resolve(names, [])


def test_write_and_read_back(spark, scratch):
    path = os.path.join(scratch, "written")
    D.write_dimension_dir(spark, path, {"users": 12, "items": 7})
    assert dims(spark, path) == {"users": 12, "items": 7}
    with pytest.raises(FileExistsError):
        D.write_dimension_dir(spark, path, {"users": 1})


def test_table_form(spark):
    lines = spark.createDataFrame(
        [("a", "p0", 1, '{"users": 3}'), ("a", "_SUCCESS", None, None), ("b", "p0", 1, "nope")],
        "dir string, file string, line_no int, line string",
    )
    assert {r.name: r.value for r in D.merge_dimensions(lines, ["a"]).collect()} == {"users": 3}
    with pytest.raises(Exception):
        D.merge_dimensions(lines, ["b"]).collect()


def test_white_space_of_any_kind_is_trimmed(spark, scratch):
    p = write_dir(scratch, "d", {"part-0": '\t{"users": 6} \r\n', "part-1": "\t\r\n", "part-2": " \n"})
    assert dims(spark, p) == {"users": 6}


def test_value_types_are_kept(spark, scratch):
    line = '{"a": "-5", "b": -5, "c": "07", "d": true, "e": 2.0, "f": null, "g": {"h": 1}, "i": " 3", "j": 99999999999999999999, "k": ""}'
    assert dims(spark, write_dir(scratch, "d", {"part-0": line})) == {"b": -5, "c": 7}


@pytest.mark.parametrize("line", ['{"users": 3} oops', '{"users": 3} {"items": 4}', '{"users": 3}}', '{"users": NaN}', '{"users": 3,}', "{'users': 3}", "[1]", '{"users": 3'])
def test_only_a_whole_json_object_is_accepted(spark, scratch, line):
    with pytest.raises(Exception, match="JSON object"):
        dims(spark, write_dir(scratch, "d", {"part-0": line}))
