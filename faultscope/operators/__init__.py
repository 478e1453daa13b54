"""Table operators: detectors, period merging, exploration and reports."""
