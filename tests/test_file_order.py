from stratum.operators.keys import file_number


def test_staged_files_sort_by_number():
    names = ["part-100000-x.parquet", "part-99999-x.parquet", "part-00002-x.parquet"]
    assert sorted(names, key=file_number) == names[::-1]
