-- with: _clean, _roster, _matchups
SELECT match_id, player_a_name, player_b_name, target FROM oriented
