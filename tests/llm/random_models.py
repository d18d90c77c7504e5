"""Text models with random weights, so every feature and neighboring token affects the output."""

from __future__ import annotations

import numpy as np

from marketloom.llm.quality import QualityModel, SubwordSettings
from marketloom.llm.toxicity import TaggerSettings, ToxicityTagger

BUCKET_BITS = 10
TOXICITY_TAGGER = ToxicityTagger(
    TaggerSettings(BUCKET_BITS),
    np.float32([*np.random.default_rng(1).normal(0, 1, 2**BUCKET_BITS), -5, 3]),
)
QUALITY_MODEL = QualityModel(
    SubwordSettings(bucket_bits=BUCKET_BITS, dimensions=1),
    np.random.default_rng(2).normal(0, 1, 2**BUCKET_BITS + 4).astype(np.float32),
)
