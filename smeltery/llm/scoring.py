"""Score documents with a fitted classifier."""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.words import chunk_slices


class Classifier(Protocol):
    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where higher means label 1 is more likely."""


def text_score(classifier: Classifier, text_col: str = "text") -> Column:
    """Score a text column with an Arrow UDF. No shuffle is needed, and no other column leaves the JVM.

    The classifier, whose size is bounded by its parameters, is broadcast to the executors with the UDF.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(classifier.scores(texts[chunk]) for chunk in chunk_slices(texts)),
                ]
            )
        )

    return score(F.make_valid_utf8(text_col))
