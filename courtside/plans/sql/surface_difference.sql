-- with: _clean, _roster, _matchups
SELECT match_id, surface, diff_surface_wr FROM matchups
