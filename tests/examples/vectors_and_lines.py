from math import e, nan, sqrt

X_VALUES = [4.0, -2.5, 0.0, 2.0]

INPUTS = {
    "matrix_rows": [
        (-5, None, None, None, None, None),
        (
            10,
            "amber",
            X_VALUES,
            [1.0, nan, None, 3.0],
            [3, None, -4],
            [" 3e2 ", "1,75"],
        ),
        (70, "birch", [], [1.0], [], []),
    ],
    "text_lines": [
        ("a", 1, " éSkal S Sévrin\t"),
        ("a", 2, "\xa0"),
        ("b", 1, "ßherlock's  hat"),
    ],
}

EXPECTED = {
    "vector_arithmetic": [
        (-5, None, None, None),
        (10, [40.0, -25.0, 0.0, 20.0], [5.0, nan, None, 5.0], [16.0, 6.25, 0.0, 4.0]),
        (70, [], None, []),
    ],
    "vector_compare_and_maximum": [
        (-5, None, None),
        (10, [True, False, None, False], [4.0, nan, None, 3.0]),
        (70, None, None),
    ],
    "vector_casts": [
        (-5, None, None, None),
        (10, [3.0, None, -4.0], [4, -2, 0, 2], [300.0, None]),
        (70, [], [], []),
    ],
    "vector_zero_negatives": [
        (-5, None, None),
        (10, [4.0, 0.0, 0.0, 2.0], 1),
        (70, [], 0),
    ],
    "vector_elementwise_math": [
        (-5, None, None, None, None),
        (
            10,
            [2.0, nan, 0.0, sqrt(2)],
            [e**x for x in X_VALUES],
            [4, -2, 0, 2],
            [0, -0.5, 0, 0],
        ),
        (70, [], [], [], []),
    ],
    "vector_map_filter_reduce": [
        (-5, None, None, None, None),
        (10, [9, 16], [-4], [16], -1),
        (70, [], [], [], 0),
    ],
    "vector_reshape_and_swap_axes": [
        (-5, None, None),
        (10, [X_VALUES], [[4.0], [-2.5], [0.0], [2.0]]),
        (70, None, None),
    ],
    "matrix_shape_profile": [
        ("xs", "double", 3, 1, 0, 4, 4, False),
        ("ys", "double", 3, 1, 1, 4, 5, False),
        ("ints", "int", 3, 1, 0, 3, 3, False),
        ("numerals", "string", 3, 1, 0, 2, 2, False),
    ],
    "matrix_mask_rows": [
        ("match", 10, [0.0, 2.0]),
        ("not_match", -5, None),
        ("not_match", 70, []),
        ("neither", -5, None),
    ],
    "matrix_take_rows": [(2, 0, -5, None), (4, -3, -5, None)],
    "matrix_gather_cells": [
        (0, 1, 0, 4.0),
        (1, 5, 3, None),
        (2, 7, 1, None),
        (3, 2, 2, None),
    ],
    "matrix_transpose": [(0, 1, 4.0), (1, 1, -2.5), (2, 1, 0.0), (3, 1, 2.0)],
    "text_lines_normalize": [
        ("a", 1, "ÉSKAL S SÉVRIN"),
        ("a", 2, ""),
        ("b", 1, "SSHERLOCK'S  HAT"),
    ],
    "text_first_match": [("a", 1, "Sévrin"), ("a", 2, None), ("b", 1, None)],
    "text_file_search": [("SSHERLOCK'S  HAT",)],
}
