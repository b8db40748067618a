from itertools import combinations
from math import inf, log

# m01 perfectly predicts the class, m02 is independent of it, and all other features are constant.
SAMPLES = [("C1", 1, 0), ("C2", 1, 1), ("NC3", 0, 0), ("NC4", 0, 1)]
FEATURES = [f"m{number:02}" for number in range(1, 17)]
CONSTANT_FEATURES = FEATURES[2:]
VECTORS = {
    (1, "p"): [0.5, 0.5],
    (1, "q"): [1, 4],
    (2, "p"): [1, None],
    (2, "q"): [-1, 2],
    (3, "p"): [1],
}

INPUTS = {
    "mutations": [
        {"sample_name": name, "plate_code": name, "m01": m01, "m02": m02}
        for name, m01, m02 in SAMPLES
    ],
    "outcome_probs": [
        (*key, outcome, prob)
        for key, probs in VECTORS.items()
        for outcome, prob in enumerate(probs)
    ],
    "documents": [
        {"doc_id": n, "text": text} for n, text in enumerate(["aAbb", "", None])
    ],
}

EXPECTED = {
    "distribution_entropy_check": [
        (1, "p", 2, 1.0, True, 1.0),
        (1, "q", 2, 5.0, False, -8.0),
        (2, "p", 2, 1.0, True, 0.0),
        (2, "q", 2, 1.0, False, -2.0),
        (3, "p", 1, 1.0, True, 0.0),
    ],
    "distribution_kl_divergence": [(1, log(1.25)), (2, inf), (3, None)],
    "document_character_entropy": [
        (0, 4, 3, 1.5),
        (1, 0, 0, 0.0),
        (2, None, None, None),
    ],
    "mutation_information_gain": [
        ("m01", 1.0, 0.0, 1.0, True),
        ("m02", 1.0, 1.0, 0.0, False),
        *((feature, 0.0, 0.0, 0.0, False) for feature in CONSTANT_FEATURES),
    ],
    "mutation_class_entropies": [
        (feature, label, 2, float(feature == "m02"))
        for feature in FEATURES
        for label in (0, 1)
    ],
    "mutation_feature_ranking": [
        (feature, log(2) * (rank == 1), rank)
        for rank, feature in enumerate(FEATURES, start=1)
    ],
    "mutation_gain_ratio_selection": [
        ("m01", 1.0, 1.0, 1.0, True, True),
        ("plate_code", 2.0, 1.0, 0.5, True, False),
        ("m02", 1.0, 0.0, 0.0, False, False),
        *((feature, 0.0, 0.0, None, False, False) for feature in CONSTANT_FEATURES),
    ],
    "mutation_pairwise_mutual_information": [
        (*pair, 0.0) for pair in combinations(FEATURES, 2)
    ],
}
