from commerce_mart.cli import main
from commerce_mart.llm import jobs
from commerce_mart.plans.catalogue import get_module_jobs
from tests.llm.support import documents


def test_cli_exposes_all_jobs_and_accepts_custom_domain_column(spark, tmp_path):
    rows = [(n, "apple pear " * 20, None, "fruit") for n in range(3)]
    rows.append((3, "iron zinc " * 20, None, "metal"))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    options = ["--domain", "source", "--weights", '{"fruit": 1, "metal": 3}']

    assert len(get_module_jobs(jobs)) == 10
    main(
        ["domain_mixing", str(tmp_path), *options, "--save-as", f"{tmp_path}/plan"],
        get_module_jobs(jobs),
    )
    plan = spark.read.parquet(f"{tmp_path}/plan").collect()
    assert {(row.domain, round(row.rate, 2)) for row in plan} == {
        ("fruit", 0.33),
        ("metal", 3.0),
    }
