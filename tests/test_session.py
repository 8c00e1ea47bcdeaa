"""Session settings."""


def test_sizing_conf_scales_with_input():
    from tidemark.session import sizing_conf
    assert sizing_conf(10 << 20)["spark.sql.shuffle.partitions"] == "200"
    assert sizing_conf(1 << 40)["spark.sql.shuffle.partitions"] == "4096"
    assert sizing_conf(100 << 40)["spark.sql.shuffle.partitions"] == "200000"
