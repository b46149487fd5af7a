"""Test that the README's examples run and that it mentions every query."""

import re
from pathlib import Path

from sluiceway.plans.index import QUERIES
from tests import awkward_data
from tests.comparing import rows

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_examples_run(spark, awkward, tmp_path):
    folder = tmp_path / "landing" / "land_readings"
    folder.mkdir(parents=True)
    (folder / "1.csv").write_text("Reading,Meter_ID\n5,M1\n7,M1\n")
    namespace = {"spark": spark, "data": awkward_data.write(tmp_path, awkward)}
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert not namespace["summary"].isEmpty()
    assert rows(namespace["readings"].select("meter_id", "reading")) == [("M1", "7")]


def test_readme_mentions_every_query():
    assert set(QUERIES) <= set(re.findall(r"\w+", README))
