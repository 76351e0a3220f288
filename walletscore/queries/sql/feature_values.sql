-- One row per wallet of `history` and feature; the two times are given in microseconds.
SELECT *
FROM (
    SELECT wallet, COLUMNS(* EXCLUDE (wallet, first_transaction, last_transaction))::DOUBLE,
           epoch_us(COLUMNS('^(first|last)_transaction$'))::DOUBLE
    FROM {features_of_history}
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (wallet))))
