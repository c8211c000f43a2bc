-- The bills a billing run writes: every member billed on the snapshot.
SELECT * FROM {{member_bills}}
