"""Analytic and balance jobs stated in plain SQL (DuckDB dialect).

Used to test the Spark plans.  ``{run_date}``, ``{first}`` and ``{last}`` are
ISO dates; times are read as UTC.
"""

DAILY_ACCOUNT_ACTIVITY_SQL = """
SELECT account_id, (transaction_time AT TIME ZONE 'UTC')::DATE AS transaction_date,
       count(*)::BIGINT AS card_rows, sum(amount)::BIGINT AS amount_sum,
       count(*) FILTER (WHERE response_code = '00')::BIGINT AS approved_rows,
       count(DISTINCT card_no)::BIGINT AS distinct_cards
FROM wh_card GROUP BY 1, 2
"""

RESPONSE_CODE_DAILY_SQL = """
SELECT transaction_date, response_code, card_rows, amount_sum,
       card_rows / sum(card_rows) OVER (PARTITION BY transaction_date) AS share
FROM (SELECT (transaction_time AT TIME ZONE 'UTC')::DATE AS transaction_date, response_code,
             count(*)::BIGINT AS card_rows, sum(amount)::BIGINT AS amount_sum
      FROM wh_card GROUP BY 1, 2)
"""

TERMINAL_DAILY_ACTIVITY_SQL = """
SELECT terminal_id, (transaction_time AT TIME ZONE 'UTC')::DATE AS transaction_date,
       count(*)::BIGINT AS card_rows, sum(amount)::BIGINT AS amount_sum,
       count(DISTINCT card_no)::BIGINT AS distinct_cards,
       count(*) FILTER (WHERE response_code IS NOT NULL AND response_code <> '00')::BIGINT
         AS declined_rows
FROM wh_card GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY amount_sum DESC, account_id)::INTEGER AS rank,
       account_id, amount_sum, card_rows
FROM (SELECT account_id, sum(amount)::BIGINT AS amount_sum, count(*)::BIGINT AS card_rows
      FROM wh_card
      WHERE (transaction_time AT TIME ZONE 'UTC')::DATE = DATE '{run_date}'
        AND account_id IS NOT NULL AND amount IS NOT NULL
      GROUP BY account_id)
ORDER BY amount_sum DESC, account_id LIMIT {k}
"""

ACCOUNT_STATUS_SUMMARY_SQL = """
SELECT account_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE status = '100')::BIGINT AS pending,
       count(*) FILTER (WHERE status = '200')::BIGINT AS success,
       count(*) FILTER (WHERE status = '400')::BIGINT AS reversed,
       count(*) FILTER (WHERE status = '500')::BIGINT AS failed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('100', '200', '400', '500'))::BIGINT
         AS other,
       max(transaction_date) AS last_transaction_date
FROM wh_core GROUP BY account_id
"""

CARD_AMOUNT_OUTLIERS_SQL = """
WITH s AS (SELECT account_id, avg(amount) AS account_mean, stddev_pop(amount) AS account_stddev
           FROM wh_card WHERE account_id IS NOT NULL AND amount IS NOT NULL
           GROUP BY account_id HAVING count(amount) >= 20)
SELECT c.id, c.account_id, c.amount, s.account_mean, s.account_stddev
FROM wh_card c JOIN s USING (account_id)
WHERE c.amount > s.account_mean + 3 * s.account_stddev
"""

CARD_VELOCITY_ALERTS_SQL = """
SELECT r.id, r.card_no, r.transaction_time, count(*)::BIGINT AS events
FROM wh_card r JOIN wh_card o
  ON o.card_no = r.card_no
 AND o.transaction_time >= r.transaction_time
 AND o.transaction_time < r.transaction_time + INTERVAL 1 HOUR
GROUP BY r.id, r.card_no, r.transaction_time
HAVING count(*) >= 3
"""

CARD_CORE_RECONCILIATION_SQL = """
WITH occ AS (SELECT occurrence_id FROM wh_card WHERE occurrence_id IS NOT NULL
             UNION SELECT occurrence_id FROM wh_core WHERE occurrence_id IS NOT NULL)
SELECT o.occurrence_id,
       (SELECT count(*) FROM wh_card c WHERE c.occurrence_id = o.occurrence_id)::BIGINT AS card_rows,
       (SELECT count(*) FROM wh_core k WHERE k.occurrence_id = o.occurrence_id)::BIGINT AS core_rows,
       CASE WHEN EXISTS (SELECT 1 FROM wh_card c WHERE c.occurrence_id = o.occurrence_id)
             AND EXISTS (SELECT 1 FROM wh_core k WHERE k.occurrence_id = o.occurrence_id) THEN 'both'
            WHEN EXISTS (SELECT 1 FROM wh_card c WHERE c.occurrence_id = o.occurrence_id)
            THEN 'card_only' ELSE 'core_only' END AS side,
       (SELECT sum(amount) FROM wh_card c WHERE c.occurrence_id = o.occurrence_id)::BIGINT
         AS card_amount,
       EXISTS (SELECT 1 FROM wh_card c JOIN wh_core k ON c.occurrence_id = k.occurrence_id
               WHERE c.occurrence_id = o.occurrence_id AND c.account_id <> k.account_id)
         AS account_mismatch,
       EXISTS (SELECT 1 FROM wh_core k WHERE k.occurrence_id = o.occurrence_id
               AND k.status = '200') AS core_success
FROM occ o
"""

CARD_USAGE_SUMMARY_SQL = """
SELECT card_no, count(*)::BIGINT AS card_rows, count(DISTINCT account_id)::BIGINT AS accounts,
       count(DISTINCT terminal_id)::BIGINT AS terminals, min(transaction_time) AS first_time,
       max(transaction_time) AS last_time, sum(amount)::BIGINT AS amount_sum
FROM wh_card WHERE card_no IS NOT NULL GROUP BY card_no
"""

WAREHOUSE_CARD_DUPLICATES_SQL = """
SELECT min(id) AS first_id, count(*)::BIGINT AS copies, transaction_time, card_no, amount,
       account_id
FROM wh_card
GROUP BY transaction_time, request_code, card_no, account_number, terminal_id, terminal_type,
         reference_id, amount, occurrence_id, response_code, credit_name, debit_name, account_id
HAVING count(*) >= 2
"""

CORE_DUPLICATE_IDS_SQL = """
SELECT id, count(*)::BIGINT AS copies,
       (count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS statuses,
       (count(DISTINCT current_balance)
        + max(CASE WHEN current_balance IS NULL THEN 1 ELSE 0 END))::BIGINT AS balances,
       count(DISTINCT transaction_date)
        + max(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END) = 1 AS same_time
FROM wh_core GROUP BY id HAVING count(*) > 1
"""

DAILY_BALANCE_CARRY_FORWARD_SQL = """
WITH days AS (SELECT range::DATE AS balance_date
              FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
accounts AS (SELECT account_id, min((transaction_date AT TIME ZONE 'UTC')::DATE) AS first_day
             FROM wh_core WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
             GROUP BY account_id),
ranked AS (
  SELECT a.account_id, d.balance_date, k.current_balance,
         (k.transaction_date AT TIME ZONE 'UTC')::DATE AS source_date,
         row_number() OVER (PARTITION BY a.account_id, d.balance_date
                            ORDER BY k.transaction_date DESC, k.id DESC,
                                     k.current_balance DESC NULLS LAST) AS rn
  FROM accounts a JOIN days d ON d.balance_date >= a.first_day
  JOIN wh_core k ON k.account_id = a.account_id
   AND (k.transaction_date AT TIME ZONE 'UTC')::DATE <= d.balance_date)
SELECT account_id, balance_date, current_balance, source_date FROM ranked WHERE rn = 1
"""

BALANCE_DAY_OVER_DAY_SQL = """
WITH closing AS (
  SELECT account_id, balance_date, current_balance AS closing_balance FROM (
    SELECT account_id, (transaction_date AT TIME ZONE 'UTC')::DATE AS balance_date, current_balance,
           row_number() OVER (PARTITION BY account_id, (transaction_date AT TIME ZONE 'UTC')::DATE
                              ORDER BY transaction_date DESC, id DESC,
                                       current_balance DESC NULLS LAST) AS rn
    FROM wh_core WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL) WHERE rn = 1)
SELECT account_id, balance_date, closing_balance,
       lag(balance_date) OVER w AS previous_date,
       closing_balance - lag(closing_balance) OVER w AS change
FROM closing WINDOW w AS (PARTITION BY account_id ORDER BY balance_date)
"""

BALANCE_KEY_VIOLATIONS_SQL = """
SELECT transaction_date, account_id, count(*)::BIGINT AS rows,
       (count(DISTINCT current_balance)
        + max(CASE WHEN current_balance IS NULL THEN 1 ELSE 0 END))::BIGINT AS balances
FROM balance_history GROUP BY transaction_date, account_id
HAVING count(*) > 1 OR account_id IS NULL
"""

BALANCE_HISTORY_DEDUPE_SQL = """
SELECT DISTINCT transaction_date, account_id, current_balance FROM balance_history
"""

REDELIVERED_MESSAGES_SQL = """
SELECT 'card_events' AS source, pos, min(feed) AS feed, count(*)::BIGINT AS copies,
       count(DISTINCT (feed, published_at, value)) > 1 AS differing
FROM card_events GROUP BY pos HAVING count(*) > 1
UNION ALL
SELECT 'core_changes', pos, min(feed), count(*)::BIGINT,
       count(DISTINCT (feed, published_at, value)) > 1
FROM core_changes GROUP BY pos HAVING count(*) > 1
"""

REPEATED_CARD_PAYLOADS_SQL = """
WITH m AS (SELECT DISTINCT pos, value, published_at FROM card_events WHERE value IS NOT NULL)
SELECT min(pos) AS first_pos, max(pos) AS last_pos, count(*)::BIGINT AS positions,
       (epoch_us(arg_max(published_at, pos)) - epoch_us(arg_min(published_at, pos))) / 1e6
         AS seconds_apart
FROM m GROUP BY value HAVING count(*) >= 2
"""

ACCOUNT_DAILY_NET_FLOW_SQL = """
WITH approved AS (
  SELECT account_id, (transaction_time AT TIME ZONE 'UTC')::DATE AS balance_date,
         count(*)::BIGINT AS approved_rows, sum(amount)::BIGINT AS approved_amount
  FROM wh_card WHERE response_code = '00' AND account_id IS NOT NULL
    AND transaction_time IS NOT NULL GROUP BY 1, 2),
moves AS (""" + BALANCE_DAY_OVER_DAY_SQL + """)
SELECT coalesce(a.account_id, m.account_id) AS account_id,
       coalesce(a.balance_date, m.balance_date) AS balance_date,
       coalesce(a.approved_rows, 0) AS approved_rows, a.approved_amount,
       m.closing_balance, m.change AS balance_change
FROM approved a FULL OUTER JOIN moves m
  ON a.account_id = m.account_id AND a.balance_date = m.balance_date
"""

# Stored end-of-day balances that the core table does not bear out.
BALANCE_HISTORY_AUDIT_SQL = """
WITH ranked AS (
    SELECT account_id, CAST(transaction_date AS DATE) AS day, current_balance,
           row_number() OVER (
               PARTITION BY account_id, CAST(transaction_date AS DATE)
               ORDER BY transaction_date DESC, id DESC, current_balance DESC NULLS LAST) AS place
    FROM wh_core
), closing AS (
    SELECT account_id, day, current_balance FROM ranked
    WHERE place = 1 AND day BETWEEN (SELECT min(transaction_date) FROM balance_history)
                                AND (SELECT max(transaction_date) FROM balance_history)
), pairs AS (
    SELECT coalesce(b.transaction_date, c.day) AS transaction_date,
           coalesce(b.account_id, c.account_id) AS account_id,
           b.transaction_date IS NOT NULL AS stored, c.day IS NOT NULL AS supported,
           b.current_balance IS NOT DISTINCT FROM c.current_balance AS alike,
           c.current_balance AS right_balance
    FROM balance_history b
    FULL JOIN closing c
      ON b.transaction_date = c.day AND b.account_id IS NOT DISTINCT FROM c.account_id
), audited AS (
    SELECT transaction_date, account_id, bool_or(supported) AS supported,
           count(*) FILTER (WHERE stored) AS stored_rows,
           count(*) FILTER (WHERE stored AND NOT (supported AND alike)) AS wrong_rows,
           max(right_balance) AS right_balance
    FROM pairs GROUP BY transaction_date, account_id
)
SELECT transaction_date, account_id,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN NOT supported THEN 'unsupported' ELSE 'different' END AS issue,
       stored_rows, wrong_rows, right_balance
FROM audited WHERE stored_rows = 0 OR wrong_rows > 0
"""

OVERDRAWN_CARD_PAYMENTS_SQL = """
WITH known AS (
    SELECT p.id, p.account_id, p.transaction_time, p.amount, c.current_balance AS balance_before,
           c.transaction_date AS balance_time,
           row_number() OVER (PARTITION BY p.id ORDER BY c.transaction_date DESC, c.id DESC,
                              c.current_balance DESC NULLS LAST) AS place
    FROM wh_card p
    JOIN wh_core c ON c.account_id = p.account_id AND c.transaction_date < p.transaction_time
     AND (p.occurrence_id IS NULL OR c.occurrence_id IS DISTINCT FROM p.occurrence_id)
    WHERE p.response_code = '00' AND p.amount IS NOT NULL
)
SELECT id, account_id, transaction_time, amount, balance_before, balance_time
FROM known WHERE place = 1 AND amount > balance_before
"""

MONTHLY_ACCOUNT_STATEMENT_SQL = """
WITH ordered AS (
    SELECT *, lag(current_balance) OVER account AS previous_balance,
           row_number() OVER account AS place
    FROM wh_core WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY transaction_date, id, current_balance NULLS FIRST,
        transaction_type NULLS FIRST, occurrence_id NULLS FIRST, status NULLS FIRST,
        transaction_code NULLS FIRST)
), payments AS (
    SELECT account_id, occurrence_id, amount, terminal_id, credit_name,
           row_number() OVER (PARTITION BY account_id, occurrence_id ORDER BY id) AS place
    FROM wh_card WHERE occurrence_id IS NOT NULL
)
SELECT c.account_id, row_number() OVER (PARTITION BY c.account_id ORDER BY c.place) AS line_no, c.id,
       c.transaction_date, c.transaction_type, c.status, c.previous_balance, c.current_balance,
       p.amount AS card_amount, p.terminal_id, p.credit_name
FROM ordered c
LEFT JOIN payments p ON p.account_id = c.account_id AND p.occurrence_id = c.occurrence_id AND p.place = 1
WHERE strftime(c.transaction_date, '%Y-%m') = '{month}'
"""
