from __future__ import annotations

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import SparkSession

from emberline.llm.tokens import Encoder


class ExecutorWithoutLibrary(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "emberline"
        ), f"task code needs {module}.{name} to be installed"
        # Check module imports too. Broadcast variables can only be loaded on a worker, so stub them with their IDs.
        return {"subimport": self.import_module, "_from_id": int}.get(
            name
        ) or super().find_class(module, name)

    def import_module(self, name: str):
        self.find_class(name, "__name__")
        return __import__(name, fromlist=["__name__"])


@pytest.fixture(autouse=True)
def tasks_bring_their_own_code(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that serialized tasks can be unpickled without emberline installed on the executors.

    Local workers can import the library from the working directory, which would mask such a dependency.
    """
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_validate(serializer: CloudPickleSerializer, task: object) -> bytes:
        pickled = original_dumps(serializer, task)
        ExecutorWithoutLibrary(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_validate)


@pytest.fixture
def encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark)
