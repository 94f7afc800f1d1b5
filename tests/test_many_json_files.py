"""Tasks list and read a folder of many JSON files, with the rows that Spark's own listing gives."""

import gzip

from salesmart.sources import scan_json_array, scan_json_object

# File contents made up for the test, some of them deliberately broken.
OBJECTS = ['{\n  "id": 1,\n  "payment_method": " crédito\\n"\n}', '{"id": "x", "total_amount": 2}', "{}", '{"id": 3', "", "null", '{"id": 4} {"id": 5}']
ARRAYS = ['[\n  {"id": 1},\n  {"id": 2, "unit_price": 1}\n]', "[]", "[\n\n]", "[null, 7]", '[{"id": 3}, {"id": "x"}]', '[{"id": 4}']


def _write(folder, texts):
    for i, text in enumerate(texts):
        (folder / f"{i % 2}").mkdir(parents=True, exist_ok=True)
        (folder / f"{i % 2}" / f"{i}.json").write_text(text, encoding="utf-8")
    (folder / "0" / "_SUCCESS").write_text('{"id": 99}')
    (folder / "1" / "zipped.json.gz").write_bytes(gzip.compress(texts[0].encode()))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_objects_are_read_by_a_task_per_folder(spark, tmp_path):
    _write(tmp_path / "orders", OBJECTS * 40)
    read = scan_json_object(spark, f"file:{tmp_path}/orders", many_files=True)
    assert read.rdd.getNumPartitions() == 2
    assert _rows(read) == _rows(scan_json_object(spark, f"{tmp_path}/orders/*"))


def test_arrays_give_a_row_per_element(spark, tmp_path):
    _write(tmp_path / "items", ARRAYS)
    read = scan_json_array(spark, f"{tmp_path}/items", many_files=True)
    assert _rows(read) == _rows(scan_json_array(spark, f"{tmp_path}/items/*"))
    (tmp_path / "none" / "0").mkdir(parents=True)
    assert scan_json_array(spark, f"{tmp_path}/none", many_files=True).count() == 0
