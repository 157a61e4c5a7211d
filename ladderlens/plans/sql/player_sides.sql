-- needs: all_sides
SELECT rec_id, side, ts, utag, opponent, deck_id, win, advantage, league, ctrophies, eligible FROM all_sides
