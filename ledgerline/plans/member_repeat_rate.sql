-- Per store of a member's first order: members, members ordering again within 30 days, and the rate.
WITH docs AS ({{sale_documents}}),
o AS (SELECT VIP_NO, TML_NUM_ID, min(order_pdate) AS t, min(SUB_UNIT_NUM_ID) AS store
      FROM docs WHERE VIP_NO IS NOT NULL AND order_pdate IS NOT NULL GROUP BY VIP_NO, TML_NUM_ID),
f AS (SELECT VIP_NO, min(t) AS first_t FROM o GROUP BY VIP_NO),
m AS (SELECT o.VIP_NO, f.first_t,
             min(o.store) FILTER (WHERE o.t = f.first_t) AS store,
             min(o.t) FILTER (WHERE o.t > f.first_t) AS next_t
      FROM o JOIN f USING (VIP_NO) GROUP BY o.VIP_NO, f.first_t)
SELECT store AS SUB_UNIT_NUM_ID, count(*) AS members,
       count(*) FILTER (WHERE next_t IS NOT NULL AND next_t <= first_t + INTERVAL 30 DAY) AS returned,
       count(*) FILTER (WHERE next_t IS NOT NULL AND next_t <= first_t + INTERVAL 30 DAY) / count(*) AS repeat_rate
FROM m GROUP BY store
