"""Shop analytics implemented as DataFrame transformations.

A ``behaviors`` argument expects cleaned behavior rows (see ``cleaning``). Functions documented as ignoring
duplicates also accept the output of ``cleaning.filter_valid_behaviors``, which avoids the deduplication shuffle.
"""
