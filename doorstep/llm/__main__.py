from doorstep.llm.cli import main

main()
