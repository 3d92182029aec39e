"""Test the staffing recursion against the closed-form Erlang C formula."""

import pytest
from tests.support.brute_force import erlang_c_seats


def test_erlang_c_seats_matches_known_values():
    """At a load of 10 erlangs, the wait probability is 0.29 with 13 seats and 0.17 with 14."""
    assert [erlang_c_seats(10, share) for share in (0.29, 0.28, 0.18)] == [13, 14, 14]
